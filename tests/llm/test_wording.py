"""Spelling variants, fingerprints and phrases against brute force, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storefloor.llm import fingerprints, phrases, spellings

SCHEMA = "doc_id long, text string, lang string, word string, n int, f int, key string, phrase string"
LOWER = str.maketrans(spellings.CAPITALS, spellings.SMALL)


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with a few very common syllables, and odd rows; every other column is in the way."""
    draw = random.Random(1)
    syllables = ["ka", "lo", "mi", "Nu", "é", "×", "s"]

    def text(words):
        return "".join("".join(draw.choices(syllables, k=draw.randint(1, 4)))
                       + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", " - ", "\x1f"]) for _ in range(words))

    texts = [text(draw.randint(0, 400)) for _ in range(60)] + [None, "", "...", " \t", "kalomi", "kalomi" * 9]
    rows = [(k, t, draw.choice(["a", "b", None, "und"]), "w", 1, 2, "k", "p") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:3] + [(None, texts[5], "a", *[None] * 5)], SCHEMA)


def edits(word: str) -> set[str]:
    """Patterns that two words share if one letter of one is replaced."""
    return {word[:k] + "*" + word[k + 1:] for k in range(len(word))}


def brute_variants(counts: dict[str, int]) -> list[tuple]:
    near, holders = defaultdict(set), defaultdict(set)
    for word in counts:
        for pattern in edits(word):
            holders[pattern].add(word)
    for word in counts:
        near[word] |= set().union(*(holders[p] for p in edits(word))) - {word}
        for k in range(len(word)):
            shorter = word[:k] + word[k + 1:]
            if shorter in counts:
                near[word].add(shorter)
                near[shorter].add(word)
    form = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts.get(form[w], 0)) for w, n in counts.items())


def variants(df) -> list[tuple]:
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in df.collect())


def test_variants_equal_brute_force(docs):
    found = Counter(w for r in docs.collect() for w in
                    re.findall("[A-Za-zÀ-ÿ]+", (r.text or "").translate(LOWER)))
    want = brute_variants({w: n for w, n in found.items() if len(w) >= 5 and n >= 3})
    assert variants(spellings.spelling_variants(docs)) == want
    assert any(w[1] for w in want)
    assert spellings.spelling_variants(docs.limit(0)).count() == 0


def test_variants_of_many_words_with_one_beginning(spark):
    # More words share their first half than fit into one cell.
    draw = random.Random(2)
    words = {"sameword" + "".join(draw.choices("abcdefgh", k=5)): 3 + draw.randrange(99) for _ in range(5500)}
    df = spark.createDataFrame([(" ".join([w] * n),) for w, n in words.items()], "text string")
    assert variants(spellings.spelling_variants(df)) == brute_variants(words)


def test_words_of_a_long_text():
    text = "kalo mi, " * 300_000
    assert sum((spellings.WORD.findall(p) for p in spellings._parts(text)), []) == ["kalo", "mi"] * 300_000


def test_fingerprints_keep_what_an_edit_leaves(spark):
    draw = random.Random(3)
    def text(size):
        return "".join(draw.choices("aeiou nrstl", k=size))
    base, other = text(4000), text(4000)
    rows = [(base, base, 1.0, 1.0), (base, "new start " + base, 0.9, 1.0), (base, other, 0.0, 0.05),
            (base, base[:3000] + other[:1000], 0.45, 0.75), (None, "", 1.0, 1.0), ("", base, 0.0, 0.0),
            ("a", "a", 1.0, 1.0), ("x" * 5000, "x" * 5000, 1.0, 1.0), ("𝒳é", "𝒳é", 1.0, 1.0),
            (base * 50, base * 50 + " end", 0.9, 1.0)]
    df = spark.createDataFrame(rows, "one string, two string, low double, high double")
    marked = df.withColumns({c: fingerprints.fingerprint(c) for c in ("one", "two")})
    for row in marked.withColumn("like", fingerprints.likeness("one", "two")).collect():
        assert row.low <= row.like <= row.high
        assert len(row.one) in (0, 160)
    assert marked.limit(0).withColumn("like", fingerprints.likeness("one", "two")).count() == 0


def test_phrase_names_do_not_depend_on_place():
    codes = np.frombuffer("".join(random.Random(4).choices("abcdef", k=900)).encode(), np.uint8).astype(np.uint32)

    def names(part):
        first = np.zeros(len(part), bool)
        first[0] = True
        for _ in range(2):
            part, first = fingerprints.phrases(part, first)
        return part.tolist()

    whole, inner = names(codes), names(codes[217:800])
    assert set(inner[8:-4]) <= set(whole)


def brute_phrases(rows, least: int) -> list[tuple]:
    f, n = Counter(), Counter()
    for row in rows:
        lang = row.lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (row.text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:i + s])) for s in range(1, 5) for i in range(len(words) - s + 1))
    known = {k: a for k, a in f.items() if a >= least and len(k[1]) > 1}
    scored = defaultdict(list)
    for (lang, words), a in known.items():
        around = [b for (other, w), b in known.items() if other == lang and len(w) > len(words)
                  and any(w[i:i + len(words)] == words for i in range(len(w)))]
        if 100 * max(around, default=0) < 80 * a:
            cuts = [(f[lang, words[:k]], f[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((2000000 * a // (l + r), k) for k, (l, r) in enumerate(cuts))
            scored[lang].append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return sorted((lang, rank, p.decode(), -a, l, r, n[lang], -s) for lang, found in scored.items()
                  for rank, (s, a, p, l, r) in enumerate(sorted(found), 1))


def test_phrases_equal_brute_force(docs):
    want = brute_phrases(docs.collect(), 5)
    assert sorted(map(tuple, phrases.collocations(docs, 5).collect())) == want and len(want) > 50
    assert phrases.collocations(docs, 5, top=3).filter("lang = 'a'").count() == 3
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_phrases_of_texts_in_several_parts(spark):
    draw = random.Random(6)
    long = " ".join(draw.choices(["red", "green", "blue", "Ünit", "x" * 50], k=60_000))
    df = spark.createDataFrame([(long, "a"), ("w" * 700_000 + " red green", "a")], "text string, lang string")
    assert sorted(map(tuple, phrases.collocations(df, 500).collect())) == brute_phrases(df.collect(), 500)


def test_two_phrases_under_one_fingerprint_are_counted_anew(spark, monkeypatch):
    df = spark.createDataFrame([("red green. blue white. " * 40, "a")], "text string, lang string")
    seeds = []

    def texts(docs, counted, seed, real=phrases._phrase_texts):
        seeds.append(seed)
        return real(docs, counted, seed).withColumn("unlike", F.lit(seed == 1))

    monkeypatch.setattr(phrases, "_phrase_texts", texts)
    assert phrases.collocations(df).count() == 2 and seeds == [1, 2]
