"""Cleaning rules of the raw click log.

A raw row is unusable when its time is missing or in the wrong unit, or when
its event name is missing or unknown. Usable rows that agree on time,
visitor, event, item and order id (nulls equal) describe one event, however
often it was delivered; the earliest arrival is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentlake.config import EVENT_NAMES, MIN_EPOCH_MS
from intentlake.functions.columns import first_match

EVENT_KEY = ("timestamp", "visitorid", "event", "itemid", "transactionid")
CLEAN_COLUMNS = EVENT_KEY + ("event_time", "received_at")

# Quarantine reasons, in the order they are tested.
REASONS = ("null_timestamp", "bad_timestamp_unit", "null_event", "unknown_event")


def with_reason(raw: DataFrame) -> DataFrame:
    """Normalise the event name and attach the first matching quarantine reason."""
    name = F.lower(F.trim(F.col("event")))
    return raw.withColumn("event", name).withColumn("reason", first_match([
        (F.col("timestamp").isNull(), "null_timestamp"),
        (F.col("timestamp") < MIN_EPOCH_MS, "bad_timestamp_unit"),
        (F.col("event").isNull(), "null_event"),
        (~F.col("event").isin(*EVENT_NAMES), "unknown_event"),
    ]))


def usable_events(raw: DataFrame) -> DataFrame:
    """Usable events with repeats still in them: enough for time bounds, and no shuffle."""
    return with_reason(raw).filter(F.col("reason").isNull()).withColumn("event_time", F.timestamp_millis(F.col("timestamp")))


def clean_events(raw: DataFrame) -> DataFrame:
    """One row per distinct usable event with its UTC event time.

    De-duplication is a grouped aggregate on the five event columns; partial
    aggregation collapses repeats before the shuffle.
    """
    kept = usable_events(raw).groupBy(*EVENT_KEY).agg(F.min("received_at").alias("received_at"))
    return kept.withColumn("event_time", F.timestamp_millis(F.col("timestamp"))).select(*CLEAN_COLUMNS)


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Unusable raw rows with their reason."""
    return with_reason(raw).filter(F.col("reason").isNotNull())


def quarantine_report(raw: DataFrame) -> DataFrame:
    """Raw rows per rejection reason, plus repeated deliveries of usable events.

    Two aggregates: rows per reason, and distinct usable events. Their few
    result rows are folded into one row and unpivoted, so no join is needed.
    """
    tagged = with_reason(raw)
    per_reason = tagged.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    distinct_events = (tagged.filter(F.col("reason").isNull()).select(*EVENT_KEY).distinct()
                       .agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit("__distinct__").alias("reason"), "rows"))
    small = per_reason.unionByName(distinct_events)

    def rows_of(reason):
        cond = F.col("reason").isNull() if reason is None else (F.col("reason") == reason)
        return F.coalesce(F.sum(F.when(cond, F.col("rows"))), F.lit(0)).cast("bigint")

    folded = small.agg(
        *[rows_of(r).alias(r) for r in REASONS],
        (rows_of(None) - rows_of("__distinct__")).alias("repeated_delivery"),
        F.coalesce(F.sum(F.when(F.col("reason") != "__distinct__", F.col("rows"))
                         .when(F.col("reason").isNull(), F.col("rows"))), F.lit(0)).alias("all_rows"),
    )
    names = REASONS + ("repeated_delivery",)
    stacked = folded.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("reason"), F.col(n).alias("rows")) for n in names])),
        "all_rows")
    return (stacked.filter(F.col("rows") > 0)
            .select("reason", "rows", (F.col("rows") / F.col("all_rows")).alias("share")))


def by_event_date(clean: DataFrame) -> DataFrame:
    """Clean events with their date, dealt out for writing: a day stays together as far as its size allows."""
    return clean.withColumn("event_date", F.to_date("event_time")).hint("rebalance", F.col("event_date"))
