"""Oversampling of the rare class with synthetic rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentlake.config import FEATURES
from intentlake.operators.campaigns import rank_rows
from intentlake.operators.neighbors import knn_rows
from intentlake.operators.quality import standardize
from intentlake.session import cut_lineage


def oversample(train: DataFrame, label: str = "converted", features=FEATURES, k: int = 5, seed: int = 42) -> DataFrame:
    """All rows of ``train`` plus synthetic positives until both classes have equal size.

    A synthetic row lies between a positive row and one of its ``k`` nearest positive rows (in standardised features),
    at the same share of the way in every feature. Columns: ``visitorid`` (of the first of the two), ``synthetic``,
    the label and the features. With fewer than two positives, or without a surplus of negatives, nothing is added.
    """
    originals = train.select("visitorid", F.lit(False).alias("synthetic"), F.col(label).cast("int").alias(label),
                             *[F.col(c).cast("double").alias(c) for c in features])
    sizes = train.agg(F.count_if(F.col(label) == 0).alias("negatives"), F.count_if(F.col(label) == 1).alias("positives"))
    negatives, positives = sizes.first()
    if negatives <= positives or positives < 2:
        return originals
    keyed = train.withColumn("_row", F.xxhash64("visitorid", "snapshot_time"))
    scaled = standardize(keyed, features, key="_row", prefix="z_")
    buyers = cut_lineage(keyed.filter(F.col(label) == 1).select(
        "_row", "visitorid", *[F.col(c).cast("double").alias(c) for c in features]).join(scaled, "_row"))
    near = knn_rows(buyers, "_row", [f"z_{c}" for c in features], k).select("src", "dst", "rank")

    each, extra = divmod(negatives - positives, positives)
    order = (-F.xxhash64("_row", F.lit(seed))).cast("double")
    copies = rank_rows(buyers.withColumn("_order", order), "_order", "_row", out="_place").withColumn(
        "_copies", F.lit(each) + (F.col("_place") <= extra).cast("int")).filter("_copies > 0").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    neighbours = near.groupBy("src").agg(F.max("rank").alias("_near")).withColumnRenamed("src", "_row")
    pick = (F.pmod(F.xxhash64("_row", "_copy", F.lit(seed + 1)), F.col("_near")) + 1).cast("int")
    chosen = copies.join(neighbours, "_row").withColumn("rank", pick).join(
        near.withColumnRenamed("src", "_row"), ["_row", "rank"])
    other = buyers.select(F.col("_row").alias("dst"), *[F.col(c).alias(f"other_{c}") for c in features])
    share = F.pmod(F.xxhash64("_row", "_copy", F.lit(seed + 2)), F.lit(1_000_000)) / 1_000_000.0
    synthetic = chosen.join(other, "dst").select(
        "visitorid", F.lit(True).alias("synthetic"), F.lit(1).alias(label),
        *[(F.col(c) + share * (F.col(f"other_{c}") - F.col(c))).alias(c) for c in features])
    return originals.unionByName(synthetic)
