"""Emotion analytics: stored peak events and the per-frame camera scores behind them.

Stored events (``emotion_events``) feed the manager's alerts and KPIs. Camera samples
(``emotion_samples``, about three a second per mirror) give group scores, normalised shares,
trailing window means, smoothed curves and a check of the recogniser against reviewers.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefloor.functions.cleaning import clean_label
from storefloor.functions.emotions import (GROUP_MEMBERS, GROUPS, clip, dominant_label,
                                           group_score, json_number, label_group, raw_score)
from storefloor.functions.ranking import overlapping_parts, top_k
from storefloor.functions.scan import KeyState, scan_sorted
from storefloor.streaming.detectors import PeakDetector

# --- stored events ----------------------------------------------------------------------------


def frustration_alerts(events: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Frustration events whose window intensity is above ``threshold`` (0-100 scale)."""
    return (events.filter((clean_label("group_label") == "frustration")
                          & (F.col("avg_window") > F.lit(threshold)))
                  .select("emotion_id", "customer_id", "session_id", "avg_window", "timestamp"))


FRUSTRATION_ALERTS_SQL = """
SELECT emotion_id, customer_id, session_id, avg_window, "timestamp" FROM emotion_events
WHERE lower(trim(group_label)) = 'frustration' AND avg_window > 0.5
"""


def latest_alerts(events: DataFrame, k: int = 10, threshold: float = 0.5) -> DataFrame:
    ranked = top_k(frustration_alerts(events, threshold), k,
                   [F.desc("timestamp"), F.desc("emotion_id")])
    return ranked.select("rank", "emotion_id", "timestamp", "customer_id", "avg_window")


LATEST_ALERTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, emotion_id DESC) AS INTEGER) AS rank,
       emotion_id, "timestamp", customer_id, avg_window
FROM ({FRUSTRATION_ALERTS_SQL}) a ORDER BY rank LIMIT 10
"""


def emotion_kpis(events: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Alert count, most frequent group (ties alphabetical) and mean window intensity."""
    group = clean_label("group_label")
    alert = (group == "frustration") & (F.col("avg_window") > F.lit(threshold))
    return events.agg(F.count_if(alert).alias("alerts"),
                      F.mode(group, True).alias("top_group"),
                      F.avg("avg_window").alias("mean_avg_window"))


EMOTION_KPIS_SQL = f"""
SELECT (SELECT count(*) FROM ({FRUSTRATION_ALERTS_SQL}) a) AS alerts,
       (SELECT g FROM (SELECT lower(trim(group_label)) AS g, count(*) AS n FROM emotion_events
                       WHERE group_label IS NOT NULL GROUP BY 1) c
        ORDER BY n DESC, g LIMIT 1) AS top_group,
       (SELECT avg(avg_window) FROM emotion_events) AS mean_avg_window
"""


def emotion_distribution(events: DataFrame) -> DataFrame:
    group = clean_label("group_label")
    return (events.filter(group.isNotNull()).groupBy(group.alias("group_label"))
                  .agg(F.count(F.lit(1)).alias("events")))


EMOTION_DISTRIBUTION_SQL = """
SELECT lower(trim(group_label)) AS group_label, count(*) AS events FROM emotion_events
WHERE group_label IS NOT NULL GROUP BY 1
"""


def recent_events(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` events with the largest ids, newest first."""
    return (events.orderBy(F.desc("emotion_id")).limit(k)
                  .select("emotion_id", "customer_id", "group_label", "avg_window", "timestamp"))


RECENT_EVENTS_SQL = """
SELECT emotion_id, customer_id, group_label, avg_window, "timestamp" FROM emotion_events
ORDER BY emotion_id DESC LIMIT 10
"""


def busiest_session(events: DataFrame, customer_id: str) -> DataFrame:
    """One-row frame: the customer's session with the most events (ties: smallest id)."""
    return (events.filter(F.col("customer_id") == F.lit(customer_id))
                  .groupBy("session_id").agg(F.count(F.lit(1)).alias("_n"))
                  .orderBy(F.desc("_n"), F.asc("session_id")).limit(1).select("session_id"))


def session_timeline(events: DataFrame, customer_id: str = "CUST-00001",
                     session_id: str | None = None) -> DataFrame:
    """All events of one customer session in time order, numbered from 1."""
    mine = events.filter(F.col("customer_id") == F.lit(customer_id))
    if session_id is None:
        mine = mine.join(busiest_session(events, customer_id), "session_id", "left_semi")
    else:
        mine = mine.filter(F.col("session_id") == F.lit(session_id))
    seq = F.row_number().over(Window.partitionBy("session_id")
                              .orderBy("timestamp", "emotion_id")).cast("int")
    return mine.select(seq.alias("seq"), "emotion_id", "timestamp", "group_label", "avg_window")


SESSION_TIMELINE_SQL = """
WITH s AS (SELECT session_id FROM emotion_events WHERE customer_id = 'CUST-00001'
           GROUP BY session_id ORDER BY count(*) DESC, session_id LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY "timestamp", emotion_id) AS INTEGER) AS seq,
       emotion_id, "timestamp", group_label, avg_window
FROM emotion_events WHERE customer_id = 'CUST-00001' AND session_id = (SELECT session_id FROM s)
"""

# Journey rows: display name and JSON key of each emotion.
JOURNEY_EMOTIONS = [("Frustration", "frustration"), ("Happiness", "happiness"),
                    ("Surprise", "surprise"), ("Neutral", "neutral")]


def emotional_journey(events: DataFrame, translate_raw: bool = False) -> DataFrame:
    """Four rows per event with the value stored under each group key of its JSON scores.

    Live events store raw labels (angry, happy, ...), which the plain reading leaves at 0;
    ``translate_raw`` adds the raw labels of each group to its value, so both ways of
    storing scores read the same.
    """
    def value(key: str):
        v = json_number(F.col("emotions"), key)
        if translate_raw:
            for raw in GROUP_MEMBERS.get(key, []):
                if raw != key:
                    v = v + json_number(F.col("emotions"), raw)
        return v

    rows = F.array(*[F.struct(F.lit(name).alias("emotion"), value(key).alias("value"))
                     for name, key in JOURNEY_EMOTIONS])
    return events.select("emotion_id", "customer_id", "session_id", "timestamp", F.inline(rows))


EMOTIONAL_JOURNEY_SQL = """
SELECT e.emotion_id, e.customer_id, e.session_id, e."timestamp", k.emotion,
       CASE WHEN json_valid(e.emotions) AND json_type(e.emotions) = 'OBJECT'
                 AND json_type(e.emotions, '$.' || k.key) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            THEN CAST(json_extract(e.emotions, '$.' || k.key) AS DOUBLE) ELSE 0.0 END AS value
FROM emotion_events e,
     (VALUES ('Frustration', 'frustration'), ('Happiness', 'happiness'),
             ('Surprise', 'surprise'), ('Neutral', 'neutral')) k(emotion, key)
"""

# --- camera samples ---------------------------------------------------------------------------


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One row per (session, frame): replayed copies of a sample are identical."""
    return samples.dropDuplicates(["session_id", "frame_no"])


def group_scores(samples: DataFrame) -> DataFrame:
    """Frustration, surprise and happiness scores and the dominant raw label per sample."""
    s = F.col("scores")
    return distinct_samples(samples).select(
        "session_id", "frame_no", "customer_id", "ts",
        *[group_score(s, g).alias(g) for g in GROUPS],
        dominant_label(s).alias("dominant_label"))


def _duck_score(label: str) -> str:
    return f"coalesce(scores['{label}'], 0.0)"


DISTINCT_SAMPLES_SQL = """
SELECT * FROM emotion_samples
QUALIFY row_number() OVER (PARTITION BY session_id, frame_no ORDER BY ts) = 1
"""

GROUP_SCORES_SQL = f"""
SELECT session_id, frame_no, customer_id, ts,
       {_duck_score('angry')} + {_duck_score('sad')} + {_duck_score('fear')} + {_duck_score('disgust')} AS frustration,
       {_duck_score('surprise')} AS surprise,
       {_duck_score('happy')} AS happiness,
       (SELECT l FROM (VALUES (0, 'angry'), (1, 'disgust'), (2, 'fear'), (3, 'happy'),
                              (4, 'sad'), (5, 'surprise'), (6, 'neutral')) t(p, l)
        WHERE scores[l] IS NOT NULL ORDER BY scores[l] DESC, p LIMIT 1) AS dominant_label
FROM ({DISTINCT_SAMPLES_SQL}) d
"""


def normalised_shares(scores: DataFrame) -> DataFrame:
    """Group scores as four shares (with a bounded neutral remainder) that sum to one."""
    f, s, h = (clip(F.col(g) / 100.0, 0.0, 0.99) for g in GROUPS)
    cap = F.when(F.greatest(f, s, h) > 0.8, F.lit(0.10)).otherwise(F.lit(0.30))
    neutral = F.least(F.greatest(1 - (f + s + h), F.lit(0.02)), cap)
    total = f + s + h + neutral
    return scores.select("session_id", "frame_no", (f / total).alias("frustration"),
                         (s / total).alias("surprise"), (h / total).alias("happiness"),
                         (neutral / total).alias("neutral"))


NORMALISED_SHARES_SQL = f"""
WITH c AS (SELECT session_id, frame_no,
                  least(greatest(frustration / 100.0, 0.0), 0.99) AS f,
                  least(greatest(surprise / 100.0, 0.0), 0.99) AS s,
                  least(greatest(happiness / 100.0, 0.0), 0.99) AS h
           FROM ({GROUP_SCORES_SQL}) g),
n AS (SELECT *, least(greatest(1 - (f + s + h), 0.02),
                      CASE WHEN greatest(f, s, h) > 0.8 THEN 0.10 ELSE 0.30 END) AS nu FROM c)
SELECT session_id, frame_no, f / (f + s + h + nu) AS frustration, s / (f + s + h + nu) AS surprise,
       h / (f + s + h + nu) AS happiness, nu / (f + s + h + nu) AS neutral
FROM n
"""

# Seconds of each group's trailing mean window.
WINDOW_SECONDS = {"frustration": 4, "surprise": 2, "happiness": 5}
# The recogniser keeps only this many latest samples per session for its means.
HISTORY = 100


# Samples of a session that are worked on together; longer sessions are cut.
PART_ROWS = 20_000


def trailing_means(scores: DataFrame, windows: dict[str, float] = WINDOW_SECONDS,
                   history: int = HISTORY, part_rows: int = PART_ROWS) -> DataFrame:
    """Per sample and group: the mean score over the trailing ``window`` seconds among the
    session's ``history`` latest samples up to and including it.

    The ``history`` frame is a bounded row window; inside it, samples older than the time
    window are filtered out, so each row costs at most ``history`` additions. Long sessions are
    cut into parts of ``part_rows`` samples that overlap by the frame.
    """
    scores = overlapping_parts(scores, ["session_id"], ["ts", "frame_no"], part_rows, history - 1)
    micros = F.unix_micros("ts")
    w = (Window.partitionBy("session_id", "part").orderBy("ts", "frame_no")
         .rowsBetween(-(history - 1), 0))
    recent = F.collect_list(F.struct(micros.alias("t"), *[F.col(g) for g in GROUPS])).over(w)
    with_recent = scores.select("session_id", "frame_no", "lead", micros.alias("_t"),
                                *GROUPS, recent.alias("_recent")).filter("not lead")
    groups = []
    for g in GROUPS:
        bound = F.col("_t") - int(windows[g] * 1_000_000)
        inside = F.filter("_recent", _not_before(bound))
        total = F.aggregate(inside, F.lit(0.0), _add_field(g))
        groups.append(F.struct(F.lit(g).alias("group_label"), F.col(g).alias("score"),
                               (total / F.size(inside)).alias("trailing_mean")))
    return with_recent.select("session_id", "frame_no", F.inline(F.array(*groups)))


TRAILING_MEANS_SQL = f"""
WITH g AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ts, frame_no) AS i
           FROM ({GROUP_SCORES_SQL}) x),
p AS (SELECT a.session_id, a.frame_no, k.group_label,
             CASE k.group_label WHEN 'frustration' THEN a.frustration
                  WHEN 'surprise' THEN a.surprise ELSE a.happiness END AS score,
             a.i, a.ts, k.w
      FROM g a, (VALUES ('frustration', 4), ('surprise', 2), ('happiness', 5)) k(group_label, w))
SELECT p.session_id, p.frame_no, p.group_label, p.score,
       avg(CASE p.group_label WHEN 'frustration' THEN b.frustration
                WHEN 'surprise' THEN b.surprise ELSE b.happiness END) AS trailing_mean
FROM p JOIN g b ON b.session_id = p.session_id AND b.i <= p.i AND b.i > p.i - 100
               AND b.ts >= p.ts - to_seconds(p.w)
GROUP BY p.session_id, p.frame_no, p.group_label, p.score
"""

def _not_before(bound):
    return lambda r: r["t"] >= bound


def _add_field(name, weight=None):
    if weight is None:
        return lambda acc, r: acc + r[name]
    return lambda acc, r: acc + r[name] * r[weight]


# Weight of the newest score in the exponential smoothing.
SMOOTHING_ALPHA = 0.22


class _Smoother(KeyState):
    def __init__(self, alpha: float):
        self.alpha = alpha
        self.level = None

    def step(self, row) -> list[tuple]:
        x = (row.frustration, row.surprise, row.happiness)
        if self.level is None:
            self.level = x
        else:
            a = self.alpha
            self.level = tuple((1 - a) * s + a * v for s, v in zip(self.level, x))
        return [] if row.lead else [(row.session_id, row.frame_no, *self.level)]


SMOOTHED_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()), T.StructField("frame_no", T.LongType()),
    T.StructField("frustration_smoothed", T.DoubleType()),
    T.StructField("surprise_smoothed", T.DoubleType()),
    T.StructField("happiness_smoothed", T.DoubleType())])


def smoothed_scores(scores: DataFrame, alpha: float = SMOOTHING_ALPHA,
                    part_rows: int = PART_ROWS) -> DataFrame:
    """Exponentially smoothed group scores per session: ``s = (1 - a) s + a x``, starting
    at the first score, in time order.

    Long sessions are cut into parts of ``part_rows`` samples. Each part begins with as many samples
    of the one before as it takes for older ones to weigh less than a double can tell.
    """
    forgotten = math.ceil(math.log(1e-18) / math.log(1 - alpha))
    parts = overlapping_parts(scores.select("session_id", "frame_no", "ts", *GROUPS), ["session_id"],
                              ["ts", "frame_no"], part_rows, forgotten)
    return scan_sorted(parts, ["session_id", "part"], ["ts", "frame_no"],
                       lambda: _Smoother(alpha), SMOOTHED_SCHEMA)


# --- recogniser against reviewers -------------------------------------------------------------

# Labels of the evaluation, in report order.
EVAL_LABELS = ["happiness", "surprise", "frustration", "neutral"]


def labelled_pairs(samples: DataFrame) -> DataFrame:
    """(truth, predicted) for every distinct sample a reviewer labelled."""
    scored = distinct_samples(samples).filter(F.col("true_label").isNotNull())
    return scored.select(clean_label("true_label").alias("truth"),
                         label_group(dominant_label(F.col("scores"))).alias("predicted"))


def confusion_matrix(pairs: DataFrame, labels: list[str] = EVAL_LABELS) -> DataFrame:
    """Pair counts on the full ``labels`` x ``labels`` grid, zero where empty."""
    grid = F.array(*[F.struct(F.lit(t).alias("truth"), F.lit(p).alias("predicted"))
                     for t in labels for p in labels])
    counts = (pairs.filter(F.col("truth").isin(labels) & F.col("predicted").isin(labels))
                   .groupBy("truth", "predicted").agg(F.count(F.lit(1)).alias("pairs")))
    cells = pairs.sparkSession.range(1).select(F.inline(grid))
    return (cells.join(counts, ["truth", "predicted"], "left")
                 .select("truth", "predicted", F.coalesce("pairs", F.lit(0)).alias("pairs")))


LABELLED_PAIRS_SQL = f"""
SELECT lower(trim(d.true_label)) AS truth,
       coalesce(CASE g.dominant_label WHEN 'angry' THEN 'frustration' WHEN 'sad' THEN 'frustration'
                  WHEN 'fear' THEN 'frustration' WHEN 'disgust' THEN 'frustration'
                  WHEN 'surprise' THEN 'surprise' WHEN 'happy' THEN 'happiness'
                  WHEN 'neutral' THEN 'neutral' END, 'unknown') AS predicted
FROM ({DISTINCT_SAMPLES_SQL}) d JOIN ({GROUP_SCORES_SQL}) g
  ON d.session_id = g.session_id AND d.frame_no = g.frame_no
WHERE d.true_label IS NOT NULL
"""

CONFUSION_MATRIX_SQL = f"""
WITH l(label) AS (VALUES ('happiness'), ('surprise'), ('frustration'), ('neutral')),
p AS ({LABELLED_PAIRS_SQL})
SELECT t.label AS truth, q.label AS predicted,
       (SELECT count(*) FROM p WHERE p.truth = t.label AND p.predicted = q.label) AS pairs
FROM l t, l q
"""


def classification_report(pairs: DataFrame, labels: list[str] = EVAL_LABELS) -> DataFrame:
    """Precision, recall, F1 and support per label; macro and weighted means; accuracy, or
    a micro mean over the listed labels when a pair falls outside them. 0/0 reads 0."""
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("truth") == F.col("predicted")).alias("hits"),
        F.count_if(~F.col("truth").isin(labels) | ~F.col("predicted").isin(labels)
                   ).alias("outside"),
        *[F.count_if((F.col("truth") == lab) & (F.col("predicted") == lab)).alias(f"tp_{i}")
          for i, lab in enumerate(labels)],
        *[F.count_if(F.col("predicted") == lab).alias(f"pp_{i}") for i, lab in enumerate(labels)],
        *[F.count_if(F.col("truth") == lab).alias(f"sup_{i}") for i, lab in enumerate(labels)])

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def f1(p, r):
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    per_label = []
    for i, lab in enumerate(labels):
        p = ratio(F.col(f"tp_{i}"), F.col(f"pp_{i}"))
        r = ratio(F.col(f"tp_{i}"), F.col(f"sup_{i}"))
        per_label.append(F.struct(F.lit(lab).alias("label"), p.alias("precision"),
                                  r.alias("recall"), f1(p, r).alias("f1"),
                                  F.col(f"sup_{i}").alias("support")))
    rows = agg.select(F.array(*per_label).alias("rows"), "n", "hits", "outside",
                      *[F.col(f"tp_{i}") for i in range(len(labels))],
                      *[F.col(f"pp_{i}") for i in range(len(labels))],
                      *[F.col(f"sup_{i}") for i in range(len(labels))])
    support = sum((F.col(f"sup_{i}") for i in range(len(labels))), F.lit(0))
    macro = F.struct(F.lit("macro avg").alias("label"),
                     *[(F.aggregate("rows", F.lit(0.0), _add_field(m))
                        / len(labels)).alias(m) for m in ("precision", "recall", "f1")],
                     support.alias("support"))
    weighted = F.struct(F.lit("weighted avg").alias("label"),
                        *[ratio(F.aggregate("rows", F.lit(0.0), _add_field(m, "support")),
                                support).alias(m) for m in ("precision", "recall", "f1")],
                        support.alias("support"))
    tp_all = sum((F.col(f"tp_{i}") for i in range(len(labels))), F.lit(0))
    pp_all = sum((F.col(f"pp_{i}") for i in range(len(labels))), F.lit(0))
    micro_p, micro_r = ratio(tp_all, pp_all), ratio(tp_all, support)
    micro = F.struct(F.lit("micro avg").alias("label"), micro_p.alias("precision"),
                     micro_r.alias("recall"), f1(micro_p, micro_r).alias("f1"),
                     support.alias("support"))
    acc = ratio(F.col("hits"), F.col("n"))
    accuracy = F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"),
                        acc.alias("recall"), acc.alias("f1"), F.col("n").alias("support"))
    overall = F.when(F.col("outside") > 0, micro).otherwise(accuracy)
    return rows.select(F.inline(F.concat("rows", F.array(macro, weighted, overall))))


# --- peaks -------------------------------------------------------------------------------------

PEAK_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("session_id", T.StringType()),
    T.StructField("group_label", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("frame_no", T.LongType()), T.StructField("dominant_label", T.StringType()),
    T.StructField("avg_window", T.DoubleType()), T.StructField("emotions", T.StringType())])


class _PeakScan(KeyState):
    def __init__(self):
        self.detector = PeakDetector()

    def step(self, row) -> list[tuple]:
        t_us = int(row.ts.value // 1000)
        fired = self.detector.step(t_us, (row.frustration, row.surprise, row.happiness))
        return [(row.customer_id, row.session_id, group, row.ts, row.frame_no,
                 row.dominant_label, mean, row.emotions) for group, mean in fired]


def scored_peaks(samples: DataFrame, every: int = 10) -> DataFrame:
    """Peak events of known customers, with the raw scores of the sample that set each off as a
    JSON object in ``emotions``.

    Every ``every``-th camera frame counts. Times are cut to the second and window means are
    rounded half-even.
    """
    s = F.col("scores")
    scored = (distinct_samples(samples)
              .filter((F.col("frame_no") % every == 0) & (F.col("customer_id") != "Unknown"))
              .select("customer_id", "session_id", "frame_no", "ts",
                      *[group_score(s, g).alias(g) for g in GROUPS], dominant_label(s).alias("dominant_label"),
                      F.to_json(F.map_filter(s, lambda _, v: v.isNotNull())).alias("emotions")))
    peaks = scan_sorted(scored, ["customer_id", "session_id"], ["ts", "frame_no"], _PeakScan, PEAK_SCHEMA)
    return peaks.withColumns({"ts": F.date_trunc("second", "ts"), "avg_window": F.bround("avg_window", 2)})


def emotion_peaks(samples: DataFrame) -> DataFrame:
    """Peak events without their scores."""
    return scored_peaks(samples).drop("emotions")


def read_intensities(events: DataFrame) -> DataFrame:
    """Add the intensity of each emotion group, read from the raw scores in ``emotions``; a missing
    label counts 0."""
    scores = F.from_json("emotions", "map<string, double>")
    return events.withColumn("_scores", scores).select(
        *events.columns, *[group_score(F.col("_scores"), g).alias(g) for g in ("frustration", "happiness", "surprise")],
        raw_score(F.col("_scores"), "neutral").alias("neutral"))
