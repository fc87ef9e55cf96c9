-- The two directions of a wrong SLA flag.
SELECT mismatch_type, CAST(count(*) AS BIGINT) AS row_count FROM (
  SELECT CASE WHEN days_in_previous_stage <= sla_days_target AND sla_met_flag = false THEN 'flag_false_but_should_be_true'
              WHEN days_in_previous_stage > sla_days_target AND sla_met_flag = true THEN 'flag_true_but_should_be_false' END AS mismatch_type
  FROM fact_stage_event WHERE days_in_previous_stage IS NOT NULL AND sla_days_target IS NOT NULL
) t WHERE mismatch_type IS NOT NULL GROUP BY mismatch_type ORDER BY mismatch_type
