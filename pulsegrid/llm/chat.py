"""Render dialogues for training, once from each participant's point of view.

In each rendering one participant speaks as the assistant and the others as
named users; system turns stay system turns. Only the assistant's words (with
their end mark) are to be trained on, and ``trained`` says where they are.

A dialogue is rendered in parts of ``PART_TURNS`` turn numbers, and a part with
more than ``PART_ROWS`` rows in pieces of at most that many, so a dialogue of
any length is spread over tasks, also where many rows share their turn numbers.
The texts in a row, by part and piece, are the whole.

A marker of turns that a text or role contains gets a backslash after its
``<``, or one more, so no text can open or end a turn; removing one restores it.

Turns are ordered by number, then role and text. A turn without role is left
out of the participants and speaks as user ``unknown``; null texts are empty.
Turns without a number come first. Rows without ``conv_id`` form one dialogue.
Repeated rows are repeated turns. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsegrid.llm.tables import written

PART_TURNS = 256
PART_ROWS = 1024
#: Rows of overfull parts that one task sorts.
RANGE_ROWS = 500_000
START, END = "<|im_start|>", "<|im_end|>\n"


def _escaped(text: Column) -> Column:
    """``text`` without anything that reads as the start or end of a turn."""
    return F.regexp_replace(text, r"<(\\*)\|im_(start|end)\|>", r"<\\$1|im_$2|>")


def _span(turn: Column, speaker: Column) -> Column:
    """A turn as head, body and whether the body is trained on."""
    own = turn["role"] == speaker
    user = F.concat(F.lit("user name="), F.regexp_replace(_escaped(turn["role"]), r"\s+", "_"))
    head = F.when(own, F.lit("assistant")).when(turn["role"] == "system", F.lit("system")).otherwise(user)
    return F.struct(F.concat(F.lit(START), head, F.lit("\n")).alias("head"), F.concat(turn["text"], F.lit(END)).alias("body"), own.alias("own"))


def _trained(spans: Column) -> Column:
    """(start, length) in characters of each body that is trained on."""
    def add(done: Column, span: Column) -> Column:
        start = done["at"] + F.length(span["head"])
        found = F.struct(start.cast("int").alias("start"), F.length(span["body"]).alias("length"))
        more = F.when(span["own"], F.concat(done["found"], F.array(found))).otherwise(done["found"])
        return F.struct((start + F.length(span["body"])).cast("int").alias("at"), more.alias("found"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("found"))
    return F.aggregate(spans, empty, add, lambda done: done["found"])


def _pieces(turns: DataFrame) -> DataFrame:
    """``turns`` with ``piece``: 0 in most parts; in overfull ones it grows with the turns' order."""
    full = written(turns.groupBy("conv_id", "part").count().where(F.col("count") > PART_ROWS), "overfull-parts")
    total = full.agg(F.sum("count")).first()[0]
    if not total:
        return turns.withColumn("piece", F.lit(0).cast("long"))
    same = turns["conv_id"].eqNullSafe(full["conv_id"]) & (turns["part"] == full["part"])
    # Numbered, so that equal rows can go to several ranges.
    rows = written(turns.join(full, same, "left_semi").withColumn("number", F.monotonically_increasing_id()), "overfull-turns")
    order = ["turn", "role", "text", "number"]
    ranges = rows.repartitionByRange(total // RANGE_ROWS + 1, "conv_id", "part", *order).withColumn("range", F.spark_partition_id().cast("long"))
    place = F.row_number().over(Window.partitionBy("conv_id", "part", "range").orderBy(*order)) - 1
    piece = F.shiftleft("range", 32) + F.floor(place / PART_ROWS)
    rest = turns.join(full, same, "left_anti").withColumn("piece", F.lit(0).cast("long"))
    return rest.unionByName(ranges.withColumn("piece", piece).drop("number", "range"))


def perspectives(turns: DataFrame) -> DataFrame:
    """(conv_id, speaker, part, piece, text, trained) from (conv_id, turn, role, text)."""
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    speakers = turns.where("role not in ('system', 'unknown')").select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct()
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1)).alias("part")
    parts = _pieces(turns.select("*", part)).groupBy("conv_id", "part", "piece").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    parts = parts.withColumn("turns", F.transform("turns", lambda t: t.withField("text", _escaped(t["text"]))))
    both = parts.join(speakers, parts["conv_id"].eqNullSafe(speakers["of"]))
    both = both.withColumn("spans", F.transform("turns", lambda t: _span(t, F.col("speaker"))))
    text = F.array_join(F.transform("spans", lambda s: F.concat(s["head"], s["body"])), "")
    return both.select("conv_id", "speaker", "part", "piece", text.alias("text"), _trained(F.col("spans")).alias("trained"))
