-- SLA compliance per event month, trusting the flag.
WITH sla AS (
  SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month_start_date, count(*) AS events, count(*) FILTER (WHERE sla_met_flag) AS met
  FROM fact_stage_event WHERE event_ts IS NOT NULL AND sla_days_target IS NOT NULL AND days_in_previous_stage IS NOT NULL AND sla_met_flag IS NOT NULL GROUP BY 1)
SELECT month_start_date, CAST(events AS BIGINT) AS sla_events_in_month, CAST(met AS BIGINT) AS sla_met_in_month,
       CASE WHEN (events) > 0 THEN CAST(CAST((2 * CAST(met AS HUGEINT) * 10000 + (events)) // (2 * (events)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END AS sla_compliance_rate
FROM sla ORDER BY month_start_date
