"""From raw documents to training tokens.

Each stage reads the documents that the one before it kept, and its result is written as Parquet before the next one
starts, so a failed run loses one stage at most. Stages need the columns doc_id, text and n_chars and documents that are
read straight from files. Null and empty texts are scored and kept like others; rows without an id, and rows that share
one, are judged one by one. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentlake.llm import decontamination, line_dedup, near_duplicates, pieces, quality
from intentlake.llm.store import written
from intentlake.sources.tables import load


def _with_key(documents: DataFrame) -> DataFrame:
    """Add ``row_key``, which names every row by its place in the files that ``documents`` are read from.

    Documents can share an id or have none, so decisions are taken by this key. Keys are in the order of the ids, and
    rows without an id come last.
    """
    return documents.withColumn("row_key", F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "_metadata.file_path", "_metadata.row_index"))


def _without(documents: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The rows whose key is not in ``unwanted``."""
    place = [F.col(f"row_key.{c}").alias(c) for c in ("file_path", "row_index")]
    return _with_key(documents).select("*", *place).join(unwanted.select(*place), ["file_path", "row_index"], "left_anti") \
        .select(*documents.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = quality.score_quality(docs, quality.corpus_model(docs, sf_dir))
    return scored.filter(F.col("score") >= quality.GOOD_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete line runs that occurred before, and documents of which nothing is left."""
    cleaned = line_dedup.remove_repeated_runs(docs)
    left = cleaned.filter((F.col("deleted_lines") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.when(F.col("deleted_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
                           .cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id."""
    groups = near_duplicates.find_near_duplicates(_with_key(docs), doc_id="row_key")
    return _without(docs, groups.filter("row_key != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of the benchmark."""
    found = decontamination.find_contamination(_with_key(docs), load(spark, sf_dir, "benchmark"), doc_id="row_key")
    return _without(docs, decontamination.count_hits(found).filter("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining documents."""
    encoded = pieces.encode_texts(docs, pieces.default_model())
    return encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("contamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
