"""From raw documents to training sequences, in stages.

Each stage takes (spark, docs, folder of tables) and returns the documents it
keeps, with the columns of ``documents``; the last returns packed sequences.
``run`` writes every stage's result to the shared folder and hands it on, so a
failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm import ngram_join, packing, queries, substring_dedup, surrogates, toxicity
from pulsegrid.llm.tables import read, written

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(docs: DataFrame) -> DataFrame:
    """The documents' own columns, with the length of the text as it now is."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject the documents that the lexicon finds toxic. Null texts count as empty and stay."""
    scored = toxicity.score(docs.select(*COLUMNS), queries.toxicity_model(spark, data_dir))
    return scored.where("predicted = 0").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, if any has one."""
    groups = written(ngram_join.similar_documents(docs), "near-copies")
    copies = groups.where("is_copy").select(F.col("doc_id").alias("copy"), F.col("text_hash").alias("copy_hash")).distinct()
    rows = docs.select(*COLUMNS, F.xxhash64("text").alias("text_hash"))
    kept = rows.join(copies, F.col("doc_id").eqNullSafe(F.col("copy")) & (F.col("text_hash") == F.col("copy_hash")), "left_anti")
    repeated = groups.where("n_shingles > 0").groupBy("doc_id", "text_hash").count().where("count > 1")
    if not repeated.isEmpty():
        kept = kept.dropDuplicates(["doc_id", "text_hash"])
    return kept.select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that repeat anywhere; what is left keeps its white space and line breaks. Null texts stay null."""
    found = substring_dedup.remove_repeats(docs.select(*COLUMNS), keep_spacing=True)
    return _documents(found.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data and secrets, under a key that is drawn for this run and not kept. Null texts stay null."""
    return _documents(surrogates.replace(docs.select(*COLUMNS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences; null texts count as empty."""
    return packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json").read_text(), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
