"""The corpus operators, applied with production settings to the stored tables
``documents``, ``labels``, ``benchmark`` and ``embeddings`` under ``base_dir``."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.llm import (contamination, digest_index, language, licences, lines, near_duplicates, passages, pieces,
                          quality, sharding, topk)
from velotide.session import shared_dir

SHARDS = tuple(f"shard-{i:03d}" for i in range(256))
GOOD = 0.7  # texts with at least this quality score pass


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _fold(folds: int, key: str = "doc_id") -> Column:
    """Which of some even folds a row is in, by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(-1))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's language; fold 0 of 5 is held out from training."""
    documents = _table(spark, base_dir, "documents")
    model = language.train(documents.where(_fold(5) != 0))
    return (documents.select("doc_id", (_fold(5) == 0).alias("held_out"),
                             language.identify(spark, model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of each document, by its id."""
    return sharding.place(_table(spark, base_dir, "documents").select("doc_id"), ["doc_id"], SHARDS)


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document as vocabulary ids, and whether decoding gives back its text."""
    vocabulary = pieces.Vocabulary.load(vocabulary_path())
    encoded = _table(spark, base_dir, "documents").select(
        "doc_id", "text", pieces.encode(spark, vocabulary, F.col("text")).alias("piece_ids"))
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
                          pieces.decode(spark, vocabulary, F.col("piece_ids")).eqNullSafe(F.col("text")).alias("restored"))


def train_quality(spark: SparkSession, documents: DataFrame, base_dir: str) -> quality.QualityModel:
    """The quality model; fold 2 of 4 is held out from training."""
    return quality.train(documents, _table(spark, base_dir, "labels").where(_fold(4) != 2))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's quality score and whether it passes."""
    documents = _table(spark, base_dir, "documents")
    model = train_quality(spark, documents, base_dir)
    return (documents.select("doc_id", (_fold(4) == 2).alias("held_out"),
                             quality.score(spark, model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's number of shingles and the group of near duplicates it is in."""
    found = near_duplicates.near_duplicates(_table(spark, base_dir, "documents"))
    return found.withColumnRenamed("component", "component_id")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return licences.find_licences(_table(spark, base_dir, "documents"))


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without passages of lines that stood in earlier ones."""
    return lines.remove_repeated_lines(_table(spark, base_dir, "documents").select("doc_id", "text"),
                                       removed="n_repeated_windows")


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = contamination.benchmark_hits(_table(spark, base_dir, "documents").select("doc_id", "text"),
                                         _table(spark, base_dir, "benchmark"))
    found_in = F.col("benchmark")
    return found.select("doc_id", found_in["n_words"].cast("long").alias("n_words"),
                        F.size(found_in["hit"]).cast("long").alias("n_hit"),
                        F.size(found_in["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(found_in["items"], ","), 256).alias("items_sha256"),
                        contamination.is_contaminated(found_in).alias("contaminated"))


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words each document has and loses, and a digest of the others."""
    return (passages.remove_repeated_passages(_table(spark, base_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return topk.top_k(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents have the same text, and which one of them stays; against a
    new index of digests."""
    index = digest_index.DigestIndex(spark, f"{shared_dir(spark)}/velotide-digests/{uuid4().hex}")
    found = digest_index.mark_duplicates(_table(spark, base_dir, "documents"), index, "documents")
    return found.select(F.col("duplicate.key").alias("doc_id"), F.col("duplicate.keep").alias("keep_id"),
                        F.col("duplicate.copies").alias("group_size"), "duplicate.kept",
                        F.lower(F.hex("duplicate.digest")).alias("text_sha256"))
