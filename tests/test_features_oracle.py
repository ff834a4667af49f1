"""Feature and snapshot queries against their DuckDB oracles, on regular and odd tables."""

import pytest

from intentlake.operators import features as ft
from intentlake.plans import features as q
from tests.oracle import assert_matches

CASES = [
    (q.ingest_events, q.INGEST_EVENTS_SQL, None),
    (q.event_quarantine_report, q.EVENT_QUARANTINE_REPORT_SQL, ["reason"]),
    (q.snapshot_schedule, q.SNAPSHOT_SCHEDULE_SQL, ["snapshot_time"]),
    (q.build_training_snapshots, q.TRAINING_SNAPSHOTS_SQL, ["visitorid", "snapshot_time"]),
    (q.snapshot_summary, q.SNAPSHOT_SUMMARY_SQL, ["level", "data_split", "snapshot_time"]),
    (q.scoring_features, q.SCORING_FEATURES_SQL, ["visitorid"]),
    (q.behavior_tiers, q.BEHAVIOR_TIERS_SQL, ["tier"]),
    (q.journey_patterns, q.JOURNEY_PATTERNS_SQL, ["pattern"]),
    (q.journey_funnel, q.JOURNEY_FUNNEL_SQL, ["stage"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_oracle(spark, request, folder, fn, sql, key):
    base = request.getfixturevalue(folder)
    n = assert_matches(fn(spark, base), sql, base, key=key)
    assert n > 0


def test_event_pairs_are_dealt_to_as_many_tasks_as_they_need(spark, sf001, monkeypatch, capsys):
    wanted = q.build_training_snapshots(spark, sf001).collect()
    monkeypatch.setattr(ft, "TASK_PAIRS", 1000)
    events = q.load(spark, sf001, "shop_events").count()
    snapshots = q.build_training_snapshots(spark, sf001)
    snapshots.explain()
    tasks = -(-events * 5 // 1000)
    assert tasks > spark.sparkContext.defaultParallelism and f", {tasks}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted(snapshots.collect()) == sorted(wanted)
