-- Events recorded from a stage that their application was not in at that time.
WITH events AS (SELECT * FROM fact_stage_event WHERE application_id IS NOT NULL AND event_ts IS NOT NULL),
moves AS (SELECT DISTINCT application_id, event_ts, to_stage FROM events WHERE to_stage IS NOT NULL AND from_stage IS DISTINCT FROM to_stage),
times AS (
  SELECT DISTINCT e.application_id, e.event_ts,
         (SELECT max(m.event_ts) FROM moves m WHERE m.application_id = e.application_id AND m.event_ts < e.event_ts) AS moved
  FROM events e),
judged AS (
  SELECT e.from_stage, e.to_stage,
         CASE WHEN t.moved IS NULL THEN e.from_stage IS NOT NULL
              ELSE NOT EXISTS (SELECT 1 FROM moves m WHERE m.application_id = e.application_id AND m.event_ts = t.moved AND m.to_stage = e.from_stage) END AS broken
  FROM events e JOIN times t ON t.application_id = e.application_id AND t.event_ts = e.event_ts),
counts AS (SELECT from_stage, to_stage, count(*) AS event_count, count(*) FILTER (WHERE broken) AS out_of_sequence_events FROM judged GROUP BY 1, 2)
SELECT *, CASE WHEN (event_count) > 0 THEN CAST(CAST((2 * CAST(out_of_sequence_events AS HUGEINT) * 10000 + (event_count)) // (2 * (event_count)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END AS out_of_sequence_rate FROM counts
