"""Labelled examples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: str, folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its id as text; a row without an id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` labelled documents, spread evenly over all ids: ``id``, ``label`` and ``text``.

    Several labels of one document are decided by majority, a tie counts as 1; null ids and labels are left out.
    The share taken follows from the number of labels, so the sample has the same size however many there are.
    """
    votes = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(
        (F.avg(label) >= 0.5).cast("int").alias("label"))
    share = min(1.0, rows / max(votes.count(), 1))
    place = F.xxhash64("doc_id", F.lit("sample")) / F.lit(2.0 ** 64) + 0.5
    chosen = votes.filter(place <= share)
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(chosen), "doc_id").select(F.col("doc_id").alias("id"), "label", "text")
