"""The corpus operators applied to whole tables: each takes (spark, folder)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm import ball_tree, chat, fill_in_middle, interleaving, ngram_join, packing, pieces, substring_dedup, surrogates, token_files, toxicity, vector_dedup
from pulsegrid.llm.tables import read
from pulsegrid.session import new_folder


def tokenizer_file(name: str) -> Path:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"]) / name


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word sequences."""
    return ngram_join.similar_documents(read(spark, data_dir, "documents")).drop("text_hash", "is_copy")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in repeated passages, and a digest of the rest."""
    kept = substring_dedup.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of up to 2048 tokens."""
    tokenizer = tokenizer_file("word_bpe_49k.json").read_text()
    return packing.pack(read(spark, data_dir, "documents"), tokenizer, end_id=1)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and describe each from what the files hold."""
    path = new_folder(spark, "tokens")
    token_files.write_tokens(read(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json").read_text(), end_id=2)
    return token_files.digests(token_files.read_tokens(spark, path))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, by inner product of 64ths."""
    rows = read(spark, data_dir, "embeddings").where(vector_dedup.usable("embedding"))
    rows = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double")).alias("vector"))
    return ball_tree.top_k(rows, rows.where("vec_id % 20 = 0"), k=20)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors tied by a cosine of 0.95 or more."""
    return vector_dedup.near_duplicates(read(spark, data_dir, "embeddings"))


def held_out() -> F.Column:
    """A fixed quarter of the documents, whose labels no model may see."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> tuple[str, list[float]]:
    """The lexicon and weights learned from the labelled documents that are not held out."""
    labels = read(spark, data_dir, "labels").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return toxicity.fit(read(spark, data_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, data_dir))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced, and what was replaced."""
    return surrogates.replace(read(spark, data_dir, "documents"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as SentencePiece ids, and a digest of the text that these decode to."""
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    decoded = pieces.decode(pieces.encode(read(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", "ids", F.sha2("text", 256).alias("text_sha256"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation, rendered once for each participant as the assistant."""
    return chat.perspectives(read(spark, data_dir, "conversations"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 24 shards of equal counts and one mixture of sources, with their sizes and checksums."""
    dealt = interleaving.deal(read(spark, data_dir, "documents"), 24)
    text = F.coalesce("text", F.lit(""))
    size, none = F.octet_length(text).cast("long") + 8, F.lit(None).cast("int")
    return dealt.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", none.alias("grown_shard"))


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rearranged for filling in a middle: digests of the results and of the texts restored from them."""
    texts = fill_in_middle.restored(fill_in_middle.transform(read(spark, data_dir, "documents")))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256")
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
