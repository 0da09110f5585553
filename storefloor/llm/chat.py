"""Format conversations with typed content parts for training, and read them back.

A conversation becomes one text. Every turn stands between control strings::

    <|im_start|>role
    content<|im_end|>

Text parts are escaped so that no control string inside them is ever taken for one: ``<|``
becomes ``<~|``, and what already looks escaped takes one more ``~``. Other parts become a
placeholder such as ``<|image|>``. The parts of a turn keep their order and stand on lines of
their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefloor.session import work_dir

START, END = "<|im_start|>", "<|im_end|>"
# Tokens that a model spends on one unit of each kind: an image tile, a second of sound,
# a page of a document.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 700}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", r"<~$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<~(~*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """One text as a list of parts."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("units")))


def _visit(part: Column) -> Column:
    """What stands in the conversation for a part, by its kind."""
    shown = F.when(part["kind"].isin(*UNIT_TOKENS), F.concat(F.lit("<|"), part["kind"], F.lit("|>")))
    return shown.otherwise(escape(F.coalesce(part["text"], F.lit(""))))


def _attachment(part: Column) -> Column:
    """The reference behind a placeholder and the tokens that it expands to."""
    tokens = F.coalesce(*[F.when(part["kind"] == kind, F.lit(n)) for kind, n in UNIT_TOKENS.items()])
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"),
                    (F.coalesce(part["units"], F.lit(1)) * tokens).alias("tokens"))


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans, attachments,
    attachment_tokens``.

    ``turns`` has ``conv_id, turn, role`` and ``parts``, a list of structs ``kind`` (text,
    image, audio, document), ``text``, ``ref`` and ``units``. ``loss_spans`` lists offset and
    length, in code points, of the content to learn from; ``attachments`` follows the order of
    the placeholders.

    Turns are ordered by ``turn``; equal ones, repeated rows included, all stay, ordered by
    their content. A null role, text or list of parts counts as empty, a part of an unknown
    kind as text, and turns without ``conv_id`` form one conversation. Other columns are
    ignored.
    """
    parts = F.coalesce("parts", F.array().cast(turns.schema["parts"].dataType))
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", "<|newline|>")
    content = turns.select(
        "conv_id", "turn", F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
        F.concat_ws("\n", F.transform(parts, _visit)).alias("body"),
        F.transform(F.filter(parts, lambda p: p["kind"].isin(*UNIT_TOKENS)), _attachment)
        .alias("attachments"),
        F.coalesce(F.col("role") == learn_from, F.lit(False)).alias("learn"))
    before = Window.partitionBy("conv_id").orderBy("turn", "head", "body").rowsBetween(
        Window.unboundedPreceding, -1)
    length = F.length("head") + F.length("body") + len(END) + 1
    placed = content.withColumns({"at": F.coalesce(F.sum(length).over(before), F.lit(0))})
    ordered = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("at", "head", "body", "attachments", "learn"))).alias("turns"))
    spans = F.transform(
        F.filter("turns", lambda t: t["learn"]),
        lambda t: F.struct((t["at"] + F.length(t["head"])).alias("start"),
                           F.length(t["body"]).alias("length")))
    attached = F.flatten(F.transform("turns", lambda t: t["attachments"]))
    return ordered.select(
        "conv_id",
        F.concat_ws("", F.transform("turns", lambda t: F.concat(
            t["head"], t["body"], F.lit(END + "\n")))).alias("formatted"),
        spans.alias("loss_spans"), attached.alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda n, a: n + a["tokens"])
        .alias("attachment_tokens"))


def read_turns(formatted: str = "formatted") -> Column:
    """The turns of a formatted conversation as structs ``role`` and ``text``."""
    blocks = F.split(F.col(formatted), r"<\|im_end\|>\n", -1)
    return F.transform(
        F.filter(blocks, lambda b: b != ""),
        lambda b: F.struct(
            unescape(F.regexp_replace(F.substring_index(F.substring(b, len(START) + 1, 1 << 30), "\n", 1),
                                      r"<\|newline\|>", "\n")).alias("role"),
            unescape(F.substring(b, F.locate("\n", b) + 1, F.length(b))).alias("text")))


def read_learned_text() -> Column:
    """All text under the loss mask of a formatted conversation, in order."""
    return F.concat_ws("", F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"]))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts, write them, and describe what the files hold.

    ``turns`` has ``conv_id, turn, role, text``. The digests are those of every turn's role
    and text, and of the text to learn from.
    """
    spark = turns.sparkSession
    path = work_dir(spark, "conversations")
    format_conversations(turns.withColumn("parts", text_part(F.col("text")))).write.parquet(path)
    stored = spark.read.parquet(path).withColumns(
        {"_turns": read_turns(), "_learned": read_learned_text()})
    every_turn = F.concat_ws("", F.transform("_turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return stored.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(every_turn, 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"),
        F.sha2("_learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "attachment_tokens")
