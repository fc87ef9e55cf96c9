-- SLA base totals over stage events with both days and target.
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE sla_met_flag) AS BIGINT) AS flagged_met,
       CAST(count(*) FILTER (WHERE days_in_previous_stage > sla_days_target) AS BIGINT) AS actually_late
FROM fact_stage_event WHERE days_in_previous_stage IS NOT NULL AND sla_days_target IS NOT NULL
