"""DuckDB SQL building blocks for the oracles of the named queries.

Each constant is one common table expression over the raw tables registered
under their own names; ``with_ctes`` joins the pieces a query needs.
"""

from __future__ import annotations


def with_ctes(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip().rstrip(",") for p in parts) + "\n"


# Distinct usable click events with their UTC event time.
CLEAN_EVENTS = """
clean AS (
  SELECT "timestamp", visitorid, ev AS event, itemid, transactionid,
         make_timestamp("timestamp" * 1000) AS event_time, CAST(min(received_at) AS TIMESTAMP) AS received_at
  FROM (SELECT *, lower(trim(event)) AS ev FROM shop_events) r
  WHERE "timestamp" IS NOT NULL AND "timestamp" >= 1000000000000
    AND ev IN ('view', 'addtocart', 'transaction')
  GROUP BY "timestamp", visitorid, ev, itemid, transactionid
)
"""

# Snapshot cut-offs for 30 / 14 / 7-day windows with their splits.
SCHEDULE = """
bounds AS (SELECT min(event_time) AS mn, max(event_time) AS mx FROM clean),
edges AS (
  SELECT CASE WHEN CAST(date_trunc('day', mn + INTERVAL 30 DAY) AS TIMESTAMP) = mn + INTERVAL 30 DAY
              THEN mn + INTERVAL 30 DAY
              ELSE CAST(date_trunc('day', mn + INTERVAL 30 DAY) AS TIMESTAMP) + INTERVAL 1 DAY END AS first_cut,
         CAST(date_trunc('day', mx - INTERVAL 14 DAY) AS TIMESTAMP) AS last_cut
  FROM bounds),
cuts AS (SELECT unnest(generate_series(first_cut, last_cut, INTERVAL 7 DAY)) AS snapshot_time FROM edges),
numbered AS (SELECT snapshot_time, CAST(row_number() OVER (ORDER BY snapshot_time) AS INTEGER) AS position,
                    count(*) OVER () AS n FROM cuts),
sized AS (SELECT *, greatest(3, CAST(round_even(0.2 * n, 0) AS INTEGER)) AS nv FROM numbered),
schedule AS (
  SELECT snapshot_time, snapshot_time - INTERVAL 30 DAY AS observation_start,
         snapshot_time + INTERVAL 14 DAY AS target_end,
         CASE WHEN position <= n - 2 * nv - 2 THEN 'train'
              WHEN position <= n - 2 * nv - 1 THEN 'purge'
              WHEN position <= n - nv - 1 THEN 'validation'
              WHEN position <= n - nv THEN 'purge'
              ELSE 'final_holdout' END AS data_split,
         position
  FROM sized)
"""

# Labelled visitor snapshots per non-purge cut-off.
SNAPSHOTS = """
snap_feats AS (
  SELECT s.snapshot_time, e.visitorid, count(*) AS total_events,
         count_if(e.event = 'view') AS view_count, count_if(e.event = 'addtocart') AS addtocart_count,
         count(DISTINCT e.itemid) AS unique_items,
         min(e."timestamp") AS first_event_time, max(e."timestamp") AS last_event_time
  FROM schedule s JOIN clean e ON e.event_time > s.observation_start AND e.event_time <= s.snapshot_time
  WHERE s.data_split <> 'purge' AND e.event IN ('view', 'addtocart')
  GROUP BY 1, 2 HAVING count(*) >= 2),
snap_buyers AS (
  SELECT DISTINCT s.snapshot_time, e.visitorid
  FROM schedule s JOIN clean e ON e.event = 'transaction' AND e.event_time > s.snapshot_time
                              AND e.event_time <= s.target_end
  WHERE s.data_split <> 'purge'),
snapshots AS (
  SELECT f.visitorid, f.snapshot_time, s.data_split, f.total_events, f.view_count, f.addtocart_count,
         f.unique_items, f.last_event_time - f.first_event_time AS activity_span_ms,
         f.addtocart_count / (f.view_count + 1) AS cart_to_view_ratio,
         f.total_events / (f.unique_items + 1) AS events_per_unique_item,
         f.first_event_time, f.last_event_time, s.observation_start, s.target_end,
         CASE WHEN b.visitorid IS NULL THEN 0 ELSE 1 END AS converted
  FROM snap_feats f JOIN schedule s USING (snapshot_time)
  LEFT JOIN snap_buyers b ON b.snapshot_time = f.snapshot_time AND b.visitorid = f.visitorid)
"""

# One unlabelled feature row per visitor as of the latest event.
SCORING = """
scoring AS (
  SELECT visitorid, count(*) AS total_events, count_if(event = 'view') AS view_count,
         count_if(event = 'addtocart') AS addtocart_count, count(DISTINCT itemid) AS unique_items,
         max("timestamp") - min("timestamp") AS activity_span_ms,
         count_if(event = 'addtocart') / (count_if(event = 'view') + 1) AS cart_to_view_ratio,
         count(*) / (count(DISTINCT itemid) + 1) AS events_per_unique_item,
         min("timestamp") AS first_event_time, max("timestamp") AS last_event_time,
         (SELECT max(event_time) FROM clean) AS scoring_time
  FROM clean WHERE event IN ('view', 'addtocart')
  GROUP BY visitorid HAVING count(*) >= 2)
"""

# The current generation's best valid score per visitor.
CURRENT_SCORES = """
current_gen AS (
  SELECT model_generation FROM intent_scores GROUP BY 1 ORDER BY max(scored_at) DESC LIMIT 1),
current_scores AS (
  SELECT visitorid, purchase_intent_score, production_threshold,
         CAST(coalesce(predicted_conversion, CASE WHEN purchase_intent_score >= production_threshold THEN 1 ELSE 0 END) AS INTEGER) AS decision,
         model_generation, CAST(scored_at AS TIMESTAMP) AS scored_at
  FROM (SELECT *, row_number() OVER (PARTITION BY visitorid ORDER BY purchase_intent_score DESC, scored_at ASC) AS rn
        FROM intent_scores
        WHERE model_generation = (SELECT model_generation FROM current_gen)
          AND purchase_intent_score IS NOT NULL AND NOT isnan(purchase_intent_score)
          AND purchase_intent_score BETWEEN 0 AND 1)
  WHERE rn = 1)
"""

# Every generation's scores joined to purchases in the following 14 days.
SCORED_OUTCOMES = """
valid_scores AS (
  SELECT model_generation, visitorid, purchase_intent_score, production_threshold,
         CAST(coalesce(predicted_conversion, CASE WHEN purchase_intent_score >= production_threshold THEN 1 ELSE 0 END) AS INTEGER) AS decision,
         CAST(scored_at AS TIMESTAMP) AS scored_at
  FROM (SELECT *, row_number() OVER (PARTITION BY model_generation, visitorid
                                     ORDER BY purchase_intent_score DESC, scored_at ASC) AS rn
        FROM intent_scores
        WHERE purchase_intent_score IS NOT NULL AND NOT isnan(purchase_intent_score)
          AND purchase_intent_score BETWEEN 0 AND 1)
  WHERE rn = 1),
scored_outcomes AS (
  SELECT v.*, CASE WHEN EXISTS (
      SELECT 1 FROM clean e WHERE e.event = 'transaction' AND e.visitorid = v.visitorid
        AND e.event_time > v.scored_at AND e.event_time <= v.scored_at + INTERVAL 14 DAY) THEN 1 ELSE 0 END
      AS actual_conversion
  FROM valid_scores v)
"""
