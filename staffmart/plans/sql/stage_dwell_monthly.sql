-- Days spent per pipeline stage by event month: moves, mean and max days, share over target.
WITH s AS (
  SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month_start_date, from_stage, count(*) AS moves, sum(days_in_previous_stage) AS days,
         max(days_in_previous_stage) AS mx, count(*) FILTER (WHERE sla_days_target IS NOT NULL) AS wt,
         count(*) FILTER (WHERE sla_days_target IS NOT NULL AND days_in_previous_stage > sla_days_target) AS ot
  FROM fact_stage_event WHERE days_in_previous_stage IS NOT NULL GROUP BY 1, 2)
SELECT month_start_date, from_stage, CAST(moves AS BIGINT) AS moves, CASE WHEN (moves) > 0 AND (days) IS NOT NULL THEN CAST(CAST(sign(CAST(days AS HUGEINT)) * ((2 * abs(CAST(days AS HUGEINT)) * 100 + (moves)) // (2 * (moves))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_days_in_stage,
       CAST(mx AS INTEGER) AS max_days_in_stage, CAST(wt AS BIGINT) AS moves_with_target, CAST(ot AS BIGINT) AS moves_over_target,
       CASE WHEN (wt) > 0 THEN CAST(CAST((2 * CAST(ot AS HUGEINT) * 10000 + (wt)) // (2 * (wt)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END AS over_target_rate
FROM s
