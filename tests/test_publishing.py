"""Published tables: readers see whole versions only; the publishing jobs write what the queries compute."""

import json

import pytest
from pyspark.sql import functions as F

from intentlake.operators import features as ft
from intentlake.plans import features
from intentlake.sources.published import latest_version, new_version


def rows(spark, value):
    return spark.range(5).withColumn("value", F.lit(value))


def values(version, table="a"):
    return {r.value for r in version.read(table).collect()}


def test_readers_see_one_whole_version_during_a_rerun_and_after_a_failed_run(spark, scratch_dir):
    path = f"{scratch_dir}/tables"
    with pytest.raises(FileNotFoundError):
        latest_version(spark, path)
    with new_version(spark, path) as first:
        first.write("a", rows(spark, 1))
        with pytest.raises(FileNotFoundError):
            latest_version(spark, path)
        first.write("b", rows(spark, 1))
    held = latest_version(spark, path)
    with pytest.raises(RuntimeError), new_version(spark, path) as failed:
        failed.write("a", rows(spark, 2))
        raise RuntimeError("the run dies between two tables")
    with new_version(spark, path) as third:
        third.write("a", rows(spark, 3))
        now = latest_version(spark, path)
        assert values(now) == values(now, "b") == {1}
        third.write("b", rows(spark, 3))
    now = latest_version(spark, path)
    assert values(now) == values(now, "b") == {3} and values(held) == {1}


def test_ingest_and_snapshot_jobs_publish_their_queries(spark, sf001, scratch_dir, monkeypatch):
    events = features.run_ingest(spark, sf001, f"{scratch_dir}/log").read("events")
    wanted = features.ingest_events(spark, sf001)
    assert events.select(*wanted.columns).exceptAll(wanted).count() == 0 and events.count() == wanted.count()
    path = f"{scratch_dir}/snapshots"
    version = features.run_snapshot_build(events, path)
    wanted = features.build_training_snapshots(spark, sf001)
    assert version.read("snapshots").count() == wanted.count()
    assert version.read("summary").count() == features.snapshot_summary(spark, sf001).count()
    broken = spark.createDataFrame([("made up", False)], "check string, passed boolean")
    monkeypatch.setattr(ft, "validate_snapshots", lambda snapshots: broken)
    with pytest.raises(ValueError, match="made up"):
        features.run_snapshot_build(events, path)
    assert latest_version(spark, path).path == version.path
