-- Stage events whose SLA flag contradicts days in stage versus target.
SELECT CAST(count(*) AS BIGINT) AS inconsistent_sla_rows FROM fact_stage_event
WHERE days_in_previous_stage IS NOT NULL AND sla_days_target IS NOT NULL
  AND ((days_in_previous_stage <= sla_days_target AND sla_met_flag = false)
    OR (days_in_previous_stage > sla_days_target AND sla_met_flag = true))
