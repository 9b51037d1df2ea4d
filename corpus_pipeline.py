"""From raw documents to model input: keep good text, once, without benchmark
passages, as vocabulary ids.

Each stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``; extra columns pass through. Texts that are
null or empty are judged like others and stay unless a stage's rule rejects them.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.llm import contamination, lines, near_duplicates, pieces, quality
from velotide.llm.queries import GOOD, train_quality, vocabulary_path
from velotide.session import shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier passes."""
    model = train_quality(spark, docs, base_dir)
    return docs.where(quality.score(spark, model, F.col("text")) >= GOOD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those left empty go."""
    shorter = lines.remove_repeated_lines(docs, removed="__windows")
    shorter = shorter.where((F.col("__windows") == 0) | (F.trim("text") != "")).drop("__windows")
    return shorter.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else shorter


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, of
    rows with the same id any one text. Null ids come last. Texts without words
    are in no group; of those, only repeats of the same id and text go."""
    document = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    marked = docs.withColumn("__document", document)
    found = near_duplicates.near_duplicates(marked, "__document").where(F.col("component") == F.col("__document"))
    kept = found.select("__document").distinct()
    return marked.join(kept, "__document", "left_semi").dropDuplicates(["__document"]).drop("__document")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    found = contamination.benchmark_hits(docs, items, into="__benchmark")
    return found.where(~contamination.is_contaminated(F.col("__benchmark"))).drop("__benchmark")


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document's id and its text as vocabulary ids."""
    vocabulary = pieces.Vocabulary.load(vocabulary_path())
    ids = pieces.encode(spark, vocabulary, F.col("text"))
    return docs.select("doc_id", ids.alias("piece_ids")).withColumn("n_pieces", F.size("piece_ids"))


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each one's result is written below the
    shared folder, so that the next one doesn't depend on lost executors."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
