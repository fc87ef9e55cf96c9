-- SLA totals as percentages of measurable stage events (exact half-up rounding).
WITH t AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE sla_met_flag) AS met, count(*) FILTER (WHERE days_in_previous_stage > sla_days_target) AS late
  FROM fact_stage_event WHERE days_in_previous_stage IS NOT NULL AND sla_days_target IS NOT NULL)
SELECT CASE WHEN n > 0 THEN CAST(CAST((2 * met * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS percentage_flagged_met_sla,
       CASE WHEN n > 0 THEN CAST(CAST((2 * late * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS percentage_late_based_on_elapsed_time
FROM t
