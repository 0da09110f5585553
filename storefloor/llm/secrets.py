"""Find passwords, keys and tokens in texts: fixed patterns, and a small convolutional
network over characters for whatever has no fixed form."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefloor.sources.tables import table_path

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# What the network judges: all long runs of the characters that keys are made of.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
KINDS = ("assign", "access", "hex", "learned")
LEFT, WIDTH = 24, 64
RESULT = "n_assign long, n_access long, n_hex long, base string, spans string"


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of all matches of the fixed patterns, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in CANDIDATE.finditer(text)]


def windows(text: str, start: int, end: int) -> list[np.ndarray]:
    """Character codes of a candidate and the text around it, in steps over its whole length.
    Codes from 128 on stand for characters outside the candidate."""
    found = []
    for first in range(start - LEFT, max(end - WIDTH, start - LEFT) + 1, WIDTH // 2):
        piece = (" " * max(0, -first) + text[max(0, first): first + WIDTH]).ljust(WIDTH)
        codes = np.minimum(np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32), 127)
        place = np.arange(first, first + WIDTH)
        found.append(np.where((place >= start) & (place < end), codes, codes + 128))
    return found


class CharacterNetwork:
    """Embedding, one convolution, maximum over places, logistic output."""

    def __init__(self, filters: int = 24, width: int = 5, size: int = 8, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.width = width
        self.weights = [draw.normal(0, 0.5, (256, size)),
                        draw.normal(0, (2 / (width * size)) ** 0.5, (width * size, filters)),
                        np.zeros(filters), draw.normal(0, 0.3, filters), np.zeros(1)]
        self.scale, self.shift, self.threshold = 1.0, 0.0, 0.5

    def _forward(self, codes: np.ndarray) -> tuple:
        embedded = self.weights[0][codes]
        places = codes.shape[1] - self.width + 1
        patches = np.concatenate([embedded[:, k: k + places] for k in range(self.width)], axis=2)
        active = patches @ self.weights[1] + self.weights[2]
        best = active.argmax(axis=1)
        top = np.maximum(np.take_along_axis(active, best[:, None], 1)[:, 0], 0)
        return top @ self.weights[3] + self.weights[4][0], top, best, patches

    def chances(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated chance that a window shows a secret."""
        raw = [self._forward(codes[k: k + 512])[0] for k in range(0, len(codes), 512)]
        return 1 / (1 + np.exp(-np.clip(self.scale * np.concatenate(raw) + self.shift, -30, 30)))

    def _gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        raw, top, best, patches = self._forward(codes)
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) / len(labels)
        back = error[:, None] * self.weights[3] * (top > 0)
        row = np.arange(len(codes))[:, None]
        chosen = patches[row, best]  # window, filter, patch
        into = np.zeros_like(self.weights[0])
        spread = (back[:, :, None] * self.weights[1].T).reshape(*back.shape, self.width, -1)
        for k in range(self.width):
            np.add.at(into, codes[row, best + k], spread[:, :, k])
        return [into, np.einsum("nf,nfp->pf", back, chosen), back.sum(0), error @ top,
                error.sum(keepdims=True)]

    def fit(self, codes: np.ndarray, labels: np.ndarray, steps: int = 500) -> None:
        """Adam on balanced batches."""
        draw = np.random.default_rng(2)
        sides = [np.flatnonzero(labels == k) for k in (0, 1)]
        mean = [np.zeros_like(w) for w in self.weights]
        square = [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            batch = np.concatenate([draw.choice(side, 32) for side in sides])
            for k, slope in enumerate(self._gradients(codes[batch], labels[batch])):
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope ** 2
                self.weights[k] -= 0.01 * (mean[k] / (1 - 0.9 ** step)
                                           / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8))

    def calibrate(self, codes: np.ndarray, labels: np.ndarray, recall: float) -> None:
        """Fit the chance to held-out findings; keep the highest threshold with this recall."""
        raw = self._forward(codes)[0]
        for _ in range(500):
            error = 1 / (1 + np.exp(-np.clip(self.scale * raw + self.shift, -30, 30))) - labels
            self.scale -= 0.05 * (error * raw).mean()
            self.shift -= 0.05 * error.mean()
        found = np.sort(self.chances(codes[labels == 1]))
        self.threshold = max(0.5, found[int((1 - recall) * len(found))])


def fit_network(docs: DataFrame, documents: int = 5000, recall: float = 0.98,
                copies: int = 8) -> CharacterNetwork | None:
    """Train on the candidates in about ``documents`` texts, picked by a hash.

    Those inside a match of a fixed pattern are the labelled findings; each is also shown
    ``copies`` times with other letters and digits, so that no single key is learned by heart.
    Every fourth candidate is held out to calibrate. Without findings there is no network.
    """
    texts = docs.select("text").filter("text is not null")
    rate = documents / max(texts.count(), documents)

    @F.pandas_udf("array<struct<codes: binary, secret: int>>")
    def label(column: pd.Series) -> pd.Series:
        rows = []
        for text in column:
            known = fixed_spans(text)
            rows.append([{"codes": windows(text, a, b)[0].astype(np.uint8).tobytes(),
                          "secret": int(any(s < b and a < e for s, _, e in known))}
                         for a, b in candidates(text)])
        return pd.Series(rows)

    sample = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < rate * 1_000_003)
    rows = sorted(sample.select(F.explode(label("text")).alias("c")).select("c.*").distinct().collect())
    if len({row.secret for row in rows}) < 2:
        return None
    codes = np.stack([np.frombuffer(row.codes, np.uint8) for row in rows])
    labels = np.array([row.secret for row in rows])
    held = np.arange(len(codes)) % 4 == 0
    if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
        return None
    draw = np.random.default_rng(3)
    known = codes[~held & (labels == 1)]
    shown = [codes[~held]]
    for _ in range(copies):
        other = known.copy()
        for low, high in ((48, 58), (65, 91), (97, 103)):
            place = (other >= low) & (other < high)
            other[place] = draw.integers(low, high, place.sum())
        shown.append(other)
    network = CharacterNetwork()
    network.fit(np.concatenate(shown), np.append(labels[~held], np.ones(copies * len(known))))
    network.calibrate(codes[held], labels[held], recall)
    return network


def find_secrets(docs: DataFrame, network: CharacterNetwork | None) -> DataFrame:
    """Add the secrets of each ``text``: counts of the three fixed kinds, ``base`` (their
    spans) and ``spans`` (those and what the network found outside them).

    Spans read ``kind:start:end``, in code points with an exclusive end, by start, joined by
    commas. A null text counts as empty. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf(RESULT)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text or ""
            base = fixed_spans(text)
            rest = [(a, b) for a, b in candidates(text)
                    if not any(s < b and a < e for s, _, e in base)] if shared.value else []
            learned = []
            if rest:
                parts = [windows(text, a, b) for a, b in rest]
                chance = shared.value.chances(np.concatenate(parts))
                first = np.cumsum([0, *map(len, parts[:-1])])
                learned = [(a, 3, b) for (a, b), p in zip(rest, np.maximum.reduceat(chance, first))
                           if p >= shared.value.threshold]
            kinds = [kind for _, kind, _ in base]
            rows.append([*map(kinds.count, range(3)), _listed(base), _listed(sorted(base + learned))])
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base", "spans"])

    names = ("n_assign", "n_access", "n_hex", "base", "spans")
    return (docs.drop(*names).withColumn("_found", scan("text")).select("*", "_found.*")
                .drop("_found"))


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the fixed patterns' spans, all spans."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return find_secrets(docs, fit_network(docs)).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")
