"""Score and experiment histories against SQL on regular and odd tables."""

import os

import pytest

from intentlake.plans import history as q
from tests.oracle import assert_matches

CASES = [(q.score_history, q.SCORE_HISTORY_SQL), (q.stability_ranking, q.STABILITY_RANKING_SQL)]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_history_matches_sql(spark, folder, fn, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(fn(spark, base), sql, base)


def test_previous_score_crosses_hours_and_skips_rows_without_a_score(spark):
    from intentlake.operators.history import with_previous_score
    rows = [(1, "2026-01-01 10:00:00", 0.1), (1, "2026-01-01 10:00:00", 0.3), (1, "2026-01-01 10:30:00", None),
            (1, "2026-01-03 09:00:00", 0.5), (1, "2026-01-03 09:00:00", None), (2, "2026-01-03 09:00:00", 0.9),
            (None, "2026-01-04 09:00:00", 0.2), (1, None, 0.2)]
    df = spark.createDataFrame(rows, "visitorid long, t string, score double").selectExpr(
        "visitorid", "timestamp(t) AS scored_at", "score")
    got = sorted((str(r.visitorid), str(r.scored_at), str(r.score), r.previous_score)
                 for r in with_previous_score(df).collect())
    assert [g[3] for g in got] == [None, None, 0.3, 0.3, 0.3, None, None, None]
