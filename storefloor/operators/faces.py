"""Face sightings from entrance and mirror cameras: framing, thinning, matching, enrolment.

The recogniser's output arrives as one row per detected face box. These jobs pick the
face that matters in each frame, grow boxes for cropping, resolve recogniser tokens to
customers, match face embeddings against the enrolled gallery and pick enrolment shots.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefloor.functions.scan import KeyState, scan_sorted
from storefloor.streaming.detectors import Debouncer

# Tokens the recogniser writes when it sees a face it cannot name.
UNKNOWN = "Unknown"


def distinct_sightings(sightings: DataFrame) -> DataFrame:
    """One row per (visit, frame, box): replayed rows are exact copies."""
    return sightings.dropDuplicates(["visit_id", "frame_no", "box_no"])


def box_area() -> F.Column:
    return ((F.col("x2") - F.col("x1")).cast("bigint") * (F.col("y2") - F.col("y1")).cast("bigint"))


def largest_face_per_frame(sightings: DataFrame) -> DataFrame:
    """The largest box of every frame (lowest box number on ties), with all its columns.

    A grouped ``min_by`` keeps the aggregation partial in every task, so a frame-heavy
    visit is reduced before the shuffle.
    """
    faces = distinct_sightings(sightings).withColumn("area", box_area())
    cols = [c for c in faces.columns if c not in ("visit_id", "frame_no")]
    best = F.min_by(F.struct(*cols), F.struct((-F.col("area")).alias("a"), F.col("box_no")))
    return (faces.groupBy("visit_id", "frame_no").agg(best.alias("_f"))
                 .select("visit_id", "frame_no", "_f.*"))


LARGEST_FACE_SQL = """
SELECT visit_id, frame_no, box_no, CAST((x2 - x1) AS BIGINT) * (y2 - y1) AS area, identity
FROM (SELECT DISTINCT * FROM face_sightings) d
QUALIFY row_number() OVER (PARTITION BY visit_id, frame_no
                           ORDER BY CAST((x2 - x1) AS BIGINT) * (y2 - y1) DESC, box_no) = 1
"""


def padded_boxes(sightings: DataFrame, margin: float = 0.2) -> DataFrame:
    """Boxes grown by ``floor(margin * size)`` on each side and clamped to the frame,
    as ``(x, y, w, h)``."""
    w, h = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    px, py = F.floor(w * margin).cast("int"), F.floor(h * margin).cast("int")
    left = F.greatest(F.lit(0), F.col("x1") - px)
    top = F.greatest(F.lit(0), F.col("y1") - py)
    right = F.least(F.col("frame_width"), F.col("x2") + px)
    bottom = F.least(F.col("frame_height"), F.col("y2") + py)
    return distinct_sightings(sightings).select(
        "visit_id", "frame_no", "box_no", left.alias("x"), top.alias("y"),
        (right - left).alias("w"), (bottom - top).alias("h"))


PADDED_BOXES_SQL = """
WITH d AS (SELECT DISTINCT * FROM face_sightings),
p AS (SELECT *, CAST(floor(0.2 * (x2 - x1)) AS INTEGER) AS px,
             CAST(floor(0.2 * (y2 - y1)) AS INTEGER) AS py FROM d)
SELECT visit_id, frame_no, box_no, greatest(0, x1 - px) AS x, greatest(0, y1 - py) AS y,
       least(frame_width, x2 + px) - greatest(0, x1 - px) AS w,
       least(frame_height, y2 + py) - greatest(0, y1 - py) AS h
FROM p
"""


def thinned_sightings(sightings: DataFrame, every: int = 30) -> DataFrame:
    """Sightings of every ``every``-th frame, the rate identity matching runs at."""
    return (distinct_sightings(sightings).filter(F.col("frame_no") % every == 0)
            .select("camera_id", "visit_id", "frame_no", "ts", "box_no", "identity"))


THINNED_SIGHTINGS_SQL = """
SELECT DISTINCT camera_id, visit_id, frame_no, ts, box_no, identity FROM face_sightings
WHERE frame_no % 30 = 0
"""


def clean_token(identity: F.Column) -> F.Column:
    """A trimmed recogniser token, or null for nothing / ``Unknown``."""
    t = F.trim(identity)
    return F.when((t != "") & (t != UNKNOWN), t)


# --- debouncing and confirmation --------------------------------------------------------------

# Seconds within which a repeated token is not reported again.
DEBOUNCE_SECONDS = 0.5


class _ReportScan(KeyState):
    """Ordered scan of one visit's usable tokens through a ``Debouncer``; yields either the
    reported sightings or the confirmations."""

    def __init__(self, gap_us: int, confirmations: bool):
        self.debouncer = Debouncer(gap_us)
        self.confirmations = confirmations

    def step(self, row) -> list[tuple]:
        reported, confirmed = self.debouncer.step(int(row.ts.value // 1000), row.token)
        if self.confirmations:
            return [(row.visit_id, row.frame_no, row.ts, row.token)] if confirmed else []
        return [(row.visit_id, row.frame_no, row.ts, row.token)] if reported else []


DEBOUNCED_SCHEMA = T.StructType([
    T.StructField("visit_id", T.StringType()), T.StructField("frame_no", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("token", T.StringType())])



def frame_tokens(sightings: DataFrame) -> DataFrame:
    """The largest face of each frame with its cleaned token (null when unusable)."""
    return (largest_face_per_frame(sightings)
            .select("visit_id", "frame_no", "ts", clean_token(F.col("identity")).alias("token")))


def debounced_sightings(sightings: DataFrame, gap_seconds: float = DEBOUNCE_SECONDS) -> DataFrame:
    """Per visit, the sightings reported after debouncing, in time order."""
    gap = int(round(gap_seconds * 1_000_000))
    tokens = frame_tokens(sightings).filter(F.col("token").isNotNull())
    return scan_sorted(tokens, ["visit_id"], ["ts", "frame_no"],
                       lambda: _ReportScan(gap, confirmations=False), DEBOUNCED_SCHEMA)


def confirmations(sightings: DataFrame, gap_seconds: float = DEBOUNCE_SECONDS) -> DataFrame:
    """Every confirmation (a report equal to the report before it) of every visit."""
    gap = int(round(gap_seconds * 1_000_000))
    tokens = frame_tokens(sightings).filter(F.col("token").isNotNull())
    return scan_sorted(tokens, ["visit_id"], ["ts", "frame_no"],
                       lambda: _ReportScan(gap, confirmations=True), DEBOUNCED_SCHEMA)


def first_resolved(confirmed: DataFrame, customers: DataFrame) -> DataFrame:
    """Per visit, the earliest confirmation whose token resolves to a customer."""
    resolved = resolve_tokens(confirmed.select("token").distinct(), customers)
    hits = (confirmed.join(resolved.filter(F.col("customer_id").isNotNull()), "token")
                     .groupBy("visit_id")
                     .agg(F.min_by(F.struct("customer_id", "ts"), F.struct("ts", "frame_no"))
                          .alias("_c")))
    return hits.select("visit_id", F.col("_c.customer_id").alias("customer_id"),
                       F.col("_c.ts").alias("confirmed_at"))


def confirmed_visits(sightings: DataFrame, customers: DataFrame,
                     gap_seconds: float = DEBOUNCE_SECONDS) -> DataFrame:
    """Per visit, the first confirmation whose token resolves to a customer: the moment a
    shopping session opens."""
    return first_resolved(confirmations(sightings, gap_seconds), customers)


# --- identity resolution ----------------------------------------------------------------------

# Length of the name fragments used to find candidate customers for a token.
QGRAM = 3


def _qgrams(text: F.Column, q: int) -> F.Column:
    """Array of (position, q-gram) of a string, positions from 1."""
    n = F.length(text)
    positions = F.sequence(F.lit(1), F.greatest(n - q + 1, F.lit(1)))
    return F.filter(F.transform(positions, lambda p: F.struct(p.alias("pos"),
                                                              F.substring(text, p, q).alias("g"))),
                    lambda s: F.length(s["g"]) == q)


def resolve_tokens(tokens: DataFrame, customers: DataFrame, q: int = QGRAM) -> DataFrame:
    """Map each distinct ``token`` to a customer: by exact id, else by name fragment.

    The fragment rule (the token, lower-cased with ``_`` as spaces, is a literal substring
    of the lower-cased name; smallest id wins) is evaluated without comparing every token
    with every name: names are indexed by their q-grams, each token looks up its rarest
    q-gram, and only names holding it are checked. Tokens shorter than ``q`` are matched
    against the names' short substrings directly.
    """
    people = customers.select("customer_id", F.lower("name").alias("lname")).distinct()
    ids = people.select(F.col("customer_id").alias("_id")).distinct()
    by_id = (tokens.join(ids, tokens["token"] == ids["_id"], "left")
                   .select("token", F.col("_id").alias("id_match")))
    frag = tokens.select("token", F.lower(F.regexp_replace("token", "_", " ")).alias("frag"))

    # Index: every q-gram of every name, and how many names hold each q-gram.
    index = people.select("customer_id", "lname", F.inline(_qgrams(F.col("lname"), q)))
    freq = index.groupBy("g").agg(F.count(F.lit(1)).alias("_n"))
    long_frag = frag.filter(F.length("frag") >= q)
    token_grams = long_frag.select("token", "frag", F.inline(_qgrams(F.col("frag"), q)))
    rarest = (token_grams.join(freq, "g", "left")
                         .groupBy("token", "frag")
                         .agg(F.min_by("g", F.struct(F.coalesce("_n", F.lit(0)), "pos")).alias("g")))
    candidates = (rarest.join(index.select("g", "customer_id", "lname"), "g")
                        .filter(F.col("lname").contains(F.col("frag"))))
    # Short fragments: compare with every substring of that length.
    short = frag.filter((F.length("frag") > 0) & (F.length("frag") < q))
    pieces = people.select(
        "customer_id",
        F.explode(F.array_distinct(F.flatten(F.transform(
            F.sequence(F.lit(1), F.lit(q - 1)),
            lambda k: F.transform(F.sequence(F.lit(1), F.greatest(F.length("lname") - k + 1,
                                                                  F.lit(1))),
                                  lambda p: F.substring("lname", p, k)))))).alias("piece"))
    short_hits = short.join(pieces, short["frag"] == pieces["piece"])
    by_name = (candidates.select("token", "customer_id")
               .unionByName(short_hits.select("token", "customer_id"))
               .groupBy("token").agg(F.min("customer_id").alias("name_match")))
    return (by_id.join(by_name, "token", "left")
                 .select("token",
                         F.coalesce("id_match", "name_match").alias("customer_id"),
                         F.when(F.col("id_match").isNotNull(), F.lit("id"))
                          .when(F.col("name_match").isNotNull(), F.lit("name"))
                          .alias("matched_by")))


def identity_resolution(sightings: DataFrame, customers: DataFrame) -> DataFrame:
    tokens = (sightings.select(clean_token(F.col("identity")).alias("token"))
                       .filter(F.col("token").isNotNull()).distinct())
    return resolve_tokens(tokens, customers)


RESOLVED_TOKENS_SQL = """
WITH t AS (SELECT DISTINCT trim(identity) AS token FROM face_sightings
           WHERE identity IS NOT NULL AND trim(identity) <> '' AND trim(identity) <> 'Unknown'),
c AS (SELECT DISTINCT customer_id, lower(name) AS lname FROM customer_master),
i AS (SELECT t.token, min(c.customer_id) AS id FROM t JOIN c ON t.token = c.customer_id GROUP BY 1),
n AS (SELECT t.token, min(c.customer_id) AS id FROM t JOIN c
        ON contains(c.lname, lower(replace(t.token, '_', ' '))) GROUP BY 1)
SELECT t.token, coalesce(i.id, n.id) AS customer_id,
       CASE WHEN i.id IS NOT NULL THEN 'id' WHEN n.id IS NOT NULL THEN 'name' END AS matched_by
FROM t LEFT JOIN i ON t.token = i.token LEFT JOIN n ON t.token = n.token
"""


# --- embeddings -------------------------------------------------------------------------------

# Largest cosine distance at which a probe is taken to be the gallery person.
MATCH_CUTOFF = 0.6
# Vectors of each side that meet in one task.
BLOCK = 2048

NEAREST_SCHEMA = "probe_id long, g_id long, g_identity string, distance double"


def _unit_rows(embeddings: pd.Series) -> np.ndarray:
    """Vectors scaled to length 1, in double precision; a zero vector stays as it is."""
    matrix = np.stack([np.asarray(e, np.float64) for e in embeddings])
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms == 0, 1.0, norms)


def _nearest_in_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """The nearest gallery vector of each probe of a cell (the smallest id on a tie)."""
    gallery = cell[cell["role"] == "gallery"].sort_values("vector_id")
    probes = cell[cell["role"] == "probe"]
    if gallery.empty or probes.empty:
        return pd.DataFrame({"probe_id": [], "g_id": [], "g_identity": [], "distance": []})
    distance = 1.0 - _unit_rows(probes["embedding"]) @ _unit_rows(gallery["embedding"]).T
    distance[np.isnan(distance)] = np.inf  # a broken vector is near to nobody
    best = distance.argmin(axis=1)
    return pd.DataFrame({"probe_id": probes["vector_id"].to_numpy(),
                         "g_id": gallery["vector_id"].to_numpy()[best],
                         "g_identity": gallery["identity"].to_numpy()[best],
                         "distance": distance[np.arange(len(best)), best]})


def _match(vectors: DataFrame, keys: list[str], block: int) -> DataFrame:
    """The nearest gallery vector among those that share ``keys`` with a probe.

    Both sides of a key are cut into blocks by a hash of the id and each pair of blocks is
    compared in a task of its own, so no task holds more than about two blocks.
    """
    blocks = vectors.groupBy(*keys).agg(*[
        F.ceil(F.count_if(F.col("role") == role) / block).cast("int").alias(f"_{role}")
        for role in ("gallery", "probe")]).filter("_gallery > 0 AND _probe > 0")
    enrolled = F.col("role") == "gallery"
    dealt = vectors.join(blocks, keys).withColumns({
        "_own": F.pmod(F.xxhash64("vector_id"), F.when(enrolled, F.col("_gallery"))
                                                 .otherwise(F.col("_probe"))).cast("int"),
        "_other": F.explode(F.sequence(F.lit(0), F.when(enrolled, F.col("_probe"))
                                                  .otherwise(F.col("_gallery")) - 1))})
    cells = dealt.select(*keys, F.when(enrolled, F.col("_own")).otherwise(F.col("_other")).alias("_g"),
                         F.when(enrolled, F.col("_other")).otherwise(F.col("_own")).alias("_p"),
                         "role", "vector_id", "identity", "embedding")
    found = cells.groupBy(*keys, "_g", "_p").applyInPandas(_nearest_in_cell, NEAREST_SCHEMA)
    return found.groupBy("probe_id").agg(
        F.min_by(F.struct("distance", "g_id", "g_identity"), F.struct("distance", "g_id")).alias("_m"))


def nearest_identity(vectors: DataFrame, cutoff: float = MATCH_CUTOFF,
                     block: int = BLOCK) -> DataFrame:
    """Exact nearest gallery vector by cosine distance for every probe.

    Every block of probes meets every block of the gallery: the work is all pairs, as an exact
    search must be, and spreads over as many tasks as there are pairs of blocks.
    """
    usable = vectors.filter(F.col("embedding").isNotNull()).withColumn("_all", F.lit(0))
    best = _match(usable, ["_all"], block)
    matched = F.col("_m.distance") <= F.lit(cutoff)
    return (vectors.filter(F.col("role") == "probe").select(F.col("vector_id").alias("probe_id"))
                   .join(best, "probe_id", "left")
                   .select("probe_id", F.when(matched, F.col("_m.g_id")).alias("matched_vector_id"),
                           F.when(matched, F.col("_m.g_identity")).otherwise(F.lit(UNKNOWN))
                            .alias("identity"),
                           F.col("_m.distance").alias("distance")))


NEAREST_IDENTITY_SQL = """
WITH g AS (SELECT vector_id, identity, CAST(embedding AS DOUBLE[]) AS embedding
           FROM face_vectors WHERE role = 'gallery'),
p AS (SELECT vector_id AS probe_id, CAST(embedding AS DOUBLE[]) AS embedding
      FROM face_vectors WHERE role = 'probe'),
d AS (SELECT p.probe_id, g.vector_id, g.identity,
             1 - list_dot_product(p.embedding, g.embedding)
                 / (sqrt(list_dot_product(p.embedding, p.embedding))
                    * sqrt(list_dot_product(g.embedding, g.embedding))) AS distance
      FROM p, g),
b AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY distance, vector_id) = 1)
SELECT p.probe_id, CASE WHEN b.distance <= 0.6 THEN b.vector_id END AS matched_vector_id,
       CASE WHEN b.distance <= 0.6 THEN b.identity ELSE 'Unknown' END AS identity, b.distance
FROM p LEFT JOIN b ON p.probe_id = b.probe_id
"""


def nearest_identity_approx(vectors: DataFrame, cutoff: float = MATCH_CUTOFF, bits: int = 8,
                            tables: int = 64, seed: int = 7, block: int = BLOCK) -> DataFrame:
    """Nearest gallery match through locality-sensitive hashing, for very large galleries.

    In each of ``tables`` hash tables a vector's key is the side of ``bits`` random planes on
    which it lies. Near vectors agree on all planes of some table; only vectors that share a
    key are compared. More bits mean fewer comparisons and call for more tables. Every reported
    match is a real pair within the cut-off; a probe whose true neighbours all miss its keys
    reads Unknown, with no distance.
    """
    @F.pandas_udf("array<int>")
    def plane_sides(embeddings: pd.Series) -> pd.Series:
        if embeddings.empty:
            return pd.Series([], dtype=object)
        matrix = np.stack([np.asarray(e, np.float64) for e in embeddings])
        planes = np.random.default_rng(seed).normal(size=(matrix.shape[1], tables * bits))
        sides = (matrix @ planes > 0).reshape(len(matrix), tables, bits)
        return pd.Series(list((sides @ (1 << np.arange(bits))).astype(np.int32)))

    keyed = vectors.filter(F.col("embedding").isNotNull()).select(
        "role", "vector_id", "identity", "embedding",
        F.posexplode(plane_sides("embedding")).alias("_table", "_side"))
    best = _match(keyed, ["_table", "_side"], block).filter(F.col("_m.distance") <= cutoff)
    return (vectors.filter(F.col("role") == "probe").select(F.col("vector_id").alias("probe_id"))
                   .join(best, "probe_id", "left")
                   .select("probe_id", F.col("_m.g_id").alias("matched_vector_id"),
                           F.coalesce(F.col("_m.g_identity"), F.lit(UNKNOWN)).alias("identity"),
                           F.col("_m.distance").alias("distance")))


# --- enrolment shots --------------------------------------------------------------------------

# Frames needed per pose before enrolment and the sharpness a usable frame must reach.
POSE_FRAMES = {"frontal": 30, "left": 15, "right": 15}
MIN_SHARPNESS = 60.0
SHOTS = 3


def best_capture_shots(sightings: DataFrame, pose_frames: dict[str, int] = POSE_FRAMES,
                       min_sharpness: float = MIN_SHARPNESS, shots: int = SHOTS) -> DataFrame:
    """Per visit and pose: of the first N usable frames (only if N exist), the sharpest few."""
    need = F.create_map(*[x for k, v in pose_frames.items() for x in (F.lit(k), F.lit(v))])
    usable = (largest_face_per_frame(sightings)
              .filter(F.col("sharpness") >= min_sharpness)
              .withColumn("_need", F.try_element_at(need, F.col("pose")))
              .filter(F.col("_need").isNotNull()))
    in_time = Window.partitionBy("visit_id", "pose").orderBy("ts", "frame_no")
    # The literal bound lets Spark cut every group to its first frames before the shuffle.
    first = (usable.withColumn("_i", F.row_number().over(in_time))
                   .filter(F.col("_i") <= max(pose_frames.values()))
                   .filter(F.col("_i") <= F.col("_need")))
    complete = (first.filter(F.col("_i") == F.col("_need"))
                     .select("visit_id", "pose").distinct())
    sharp = Window.partitionBy("visit_id", "pose").orderBy(F.desc("sharpness"), "ts", "frame_no")
    return (first.join(complete, ["visit_id", "pose"], "left_semi")
                 .withColumn("shot", F.row_number().over(sharp).cast("int"))
                 .filter(F.col("shot") <= shots)
                 .select("visit_id", "pose", "frame_no", "sharpness", "shot"))


BEST_CAPTURE_SHOTS_SQL = f"""
WITH l AS ({LARGEST_FACE_SQL.replace("area, identity", "area, identity, pose, sharpness, ts")}),
u AS (SELECT *, CASE pose WHEN 'frontal' THEN 30 WHEN 'left' THEN 15 WHEN 'right' THEN 15 END AS need
      FROM l WHERE sharpness >= 60),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY visit_id, pose ORDER BY ts, frame_no) AS i
                     FROM u WHERE need IS NOT NULL) x WHERE i <= need),
c AS (SELECT DISTINCT visit_id, pose FROM f WHERE i = need)
SELECT visit_id, pose, frame_no, sharpness, CAST(shot AS INTEGER) AS shot FROM (
  SELECT f.*, row_number() OVER (PARTITION BY f.visit_id, f.pose ORDER BY sharpness DESC, ts, frame_no) AS shot
  FROM f JOIN c ON f.visit_id = c.visit_id AND f.pose = c.pose) s
WHERE shot <= 3
"""
