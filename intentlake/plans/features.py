"""Named queries of the click-log ingest and point-in-time feature jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentlake.config import DEFAULT_WINDOWS, Windows
from intentlake.operators import features as ft
from intentlake.operators import journeys
from intentlake.plans.sql_parts import CLEAN_EVENTS, SCHEDULE, SCORING, SNAPSHOTS, with_ctes
from intentlake.sources import events as ev
from intentlake.sources.published import Version, new_version
from intentlake.sources.tables import load
from intentlake.session import cut_lineage


def clean_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.clean_events(load(spark, base_dir, "shop_events"))


def schedule_of(spark: SparkSession, base_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """The schedule only needs the first and last event time, which repeats do not change."""
    return ft.snapshot_schedule(ev.usable_events(load(spark, base_dir, "shop_events")), windows)


def snapshot_plan(spark: SparkSession, base_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    return ft.training_snapshots(clean_events(spark, base_dir), schedule_of(spark, base_dir, windows), windows,
                                 load(spark, base_dir, "shop_events").count())


def scoring_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = ev.usable_events(load(spark, base_dir, "shop_events")).agg(F.max("event_time")).scalar()
    return ft.scoring_features(clean_events(spark, base_dir), latest)


def snapshots_of(spark: SparkSession, base_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Training snapshots written once to the shared checkpoint folder.

    Consumers run several jobs over them (statistics, then projections, then
    fits); reading the written table keeps each job from rebuilding the
    snapshots from the raw click log.
    """
    return cut_lineage(snapshot_plan(spark, base_dir, windows))


def scoring_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring features written once to the shared checkpoint folder (see ``snapshots_of``)."""
    return cut_lineage(scoring_plan(spark, base_dir))


# ---------------------------------------------------------------- queries

def ingest_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean, typed, de-duplicated click events."""
    return clean_events(spark, base_dir)


def event_quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw click rows rejected per reason, plus repeated deliveries."""
    return ev.quarantine_report(load(spark, base_dir, "shop_events"))


def snapshot_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training cut-offs with splits and purge gaps over the clean event span."""
    return schedule_of(spark, base_dir)


def build_training_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leakage-safe labelled visitor snapshots per cut-off."""
    return snapshot_plan(spark, base_dir)


def snapshot_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ft.snapshot_summary(snapshots_of(spark, base_dir))


def validate_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return ft.validate_snapshots(snapshots_of(spark, base_dir))


def scoring_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One unlabelled feature row per visitor as of the latest event."""
    return scoring_plan(spark, base_dir)


def behavior_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return journeys.behavior_tiers(snapshots_of(spark, base_dir))


def journey_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return journeys.journey_patterns(snapshots_of(spark, base_dir))


def journey_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return journeys.journey_funnel(snapshots_of(spark, base_dir))


# ---------------------------------------------------------------- jobs that publish tables

def run_ingest(spark: SparkSession, base_dir: str, path: str) -> Version:
    """Publish the clean event table (``events``, partitioned by event date) and its ``quarantine`` as one version."""
    raw = load(spark, base_dir, "shop_events")
    with new_version(spark, path) as version:
        version.write("events", ev.by_event_date(ev.clean_events(raw)), ("event_date",))
        version.write("quarantine", ev.quarantined_rows(raw), ("reason",))
    return version


def run_snapshot_build(clean: DataFrame, path: str, windows: Windows = DEFAULT_WINDOWS) -> Version:
    """Publish the ``snapshots`` of clean events, partitioned by cut-off, and their ``summary`` as one version.

    A table that fails a validation check is never published; the error names the checks.
    """
    with new_version(clean.sparkSession, path) as version:
        snapshots = version.write("snapshots", ft.training_snapshots(clean, windows=windows, events=clean.count()),
                                  ("snapshot_time",))
        failed = ft.validate_snapshots(snapshots).filter(~F.col("passed")).collect()
        if failed:
            raise ValueError("snapshot validation failed: " + ", ".join(r["check"] for r in failed))
        version.write("summary", ft.snapshot_summary(snapshots))
    return version


# ---------------------------------------------------------------- DuckDB oracles

INGEST_EVENTS_SQL = with_ctes(CLEAN_EVENTS) + "SELECT * FROM clean"

EVENT_QUARANTINE_REPORT_SQL = with_ctes(CLEAN_EVENTS, """
tagged AS (
  SELECT *, CASE WHEN "timestamp" IS NULL THEN 'null_timestamp'
                 WHEN "timestamp" < 1000000000000 THEN 'bad_timestamp_unit'
                 WHEN event IS NULL THEN 'null_event'
                 WHEN lower(trim(event)) NOT IN ('view', 'addtocart', 'transaction') THEN 'unknown_event'
            END AS reason
  FROM shop_events),
counts AS (
  SELECT reason, count(*) AS rows FROM tagged WHERE reason IS NOT NULL GROUP BY 1
  UNION ALL
  SELECT 'repeated_delivery', (SELECT count(*) FROM tagged WHERE reason IS NULL) - (SELECT count(*) FROM clean))
""") + "SELECT reason, rows, rows / (SELECT count(*) FROM shop_events) AS share FROM counts WHERE rows > 0"

SNAPSHOT_SCHEDULE_SQL = with_ctes(CLEAN_EVENTS, SCHEDULE) + "SELECT * FROM schedule"

TRAINING_SNAPSHOTS_SQL = with_ctes(CLEAN_EVENTS, SCHEDULE, SNAPSHOTS) + "SELECT * FROM snapshots"

SNAPSHOT_SUMMARY_SQL = with_ctes(CLEAN_EVENTS, SCHEDULE, SNAPSHOTS) + """
SELECT 'cutoff' AS level, data_split, snapshot_time, count(*) AS rows, count(DISTINCT visitorid) AS visitors,
       count_if(converted = 1) AS positives, count_if(converted = 1) / count(*) AS positive_rate,
       min(snapshot_time) AS first_cutoff, max(snapshot_time) AS last_cutoff
FROM snapshots GROUP BY data_split, snapshot_time
UNION ALL
SELECT 'split', data_split, NULL, count(*), count(DISTINCT visitorid), count_if(converted = 1),
       count_if(converted = 1) / count(*), min(snapshot_time), max(snapshot_time)
FROM snapshots GROUP BY data_split
"""

SCORING_FEATURES_SQL = with_ctes(CLEAN_EVENTS, SCORING) + "SELECT * FROM scoring"

BEHAVIOR_TIERS_SQL = with_ctes(CLEAN_EVENTS, SCHEDULE, SNAPSHOTS) + """
SELECT tier, count(*) AS rows, avg(CASE WHEN addtocart_count > 0 THEN 1.0 ELSE 0.0 END) AS cart_rate,
       count_if(converted = 1) AS converted, count_if(converted = 1) / count(*) AS conversion_rate
FROM (SELECT *, CASE WHEN addtocart_count >= 3 THEN 'carts >= 3' WHEN addtocart_count >= 1 THEN 'carts 1-2'
                     WHEN view_count >= 5 THEN 'no cart, views >= 5' ELSE 'light' END AS tier FROM snapshots)
GROUP BY tier
"""

JOURNEY_PATTERNS_SQL = with_ctes(CLEAN_EVENTS, SCHEDULE, SNAPSHOTS) + """
SELECT pattern, count(*) AS snapshots, count(DISTINCT visitorid) AS visitors, avg(total_events) AS mean_events,
       avg(addtocart_count) AS mean_carts
FROM (SELECT *, CASE WHEN converted = 1 THEN 'converted' WHEN addtocart_count > 0 THEN 'cart without conversion'
                     WHEN view_count > 0 THEN 'view without cart' ELSE 'other' END AS pattern FROM snapshots)
GROUP BY pattern
"""

JOURNEY_FUNNEL_SQL = with_ctes(CLEAN_EVENTS, SCHEDULE, SNAPSHOTS, """
c AS (SELECT count(*) AS eligible, count_if(view_count > 0) AS viewed, count_if(addtocart_count > 0) AS carted,
             count_if(converted = 1) AS converted FROM snapshots),
stages AS (
  SELECT 'eligible' AS stage, 1 AS stage_order, eligible AS count, eligible AS e FROM c
  UNION ALL SELECT 'viewed', 2, viewed, eligible FROM c
  UNION ALL SELECT 'carted', 3, carted, eligible FROM c
  UNION ALL SELECT 'converted', 4, converted, eligible FROM c)
""") + """
SELECT stage, stage_order, count, CASE WHEN e = 0 THEN 0 ELSE count / e END AS share,
       CASE WHEN stage_order = 1 THEN NULL
            WHEN lag(count) OVER (ORDER BY stage_order) = 0 THEN 0
            ELSE count / lag(count) OVER (ORDER BY stage_order) END AS step_ratio
FROM stages
"""
