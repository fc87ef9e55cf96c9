-- SLA compliance per event month and stage entered.
SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month_start_date, to_stage, CAST(count(*) AS BIGINT) AS sla_events,
       CAST(count(*) FILTER (WHERE sla_met_flag) AS BIGINT) AS sla_met,
       CASE WHEN (count(*)) > 0 THEN CAST(CAST((2 * CAST(count(*) FILTER (WHERE sla_met_flag) AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END AS sla_compliance_rate
FROM fact_stage_event WHERE event_ts IS NOT NULL AND sla_days_target IS NOT NULL AND days_in_previous_stage IS NOT NULL AND sla_met_flag IS NOT NULL
GROUP BY 1, 2
