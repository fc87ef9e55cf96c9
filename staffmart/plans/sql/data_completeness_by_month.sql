-- SLA field completeness of stage events per event month.
SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month_start_date, CAST(count(*) AS BIGINT) AS total_rows,
       CASE WHEN (count(*)) > 0 THEN CAST(CAST((2 * CAST(count(*) FILTER (WHERE sla_days_target IS NULL) AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS percentage_null_sla_days_target,
       CASE WHEN (count(*)) > 0 THEN CAST(CAST((2 * CAST(count(*) FILTER (WHERE sla_met_flag IS NULL) AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS percentage_null_sla_met_flag,
       CASE WHEN (count(*)) > 0 THEN CAST(CAST((2 * CAST(count(*) FILTER (WHERE days_in_previous_stage IS NULL) AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS percentage_null_days_in_previous_stage
FROM fact_stage_event GROUP BY 1 ORDER BY 1 NULLS FIRST
