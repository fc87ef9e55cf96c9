-- Rows breaking each lifecycle rule, most violations first.
SELECT check_id, table_name, check_description, CAST(bad_row_count AS BIGINT) AS bad_row_count FROM (
  SELECT '5A.1' AS check_id, 'fact_requisition' AS table_name, 'Requisition close_date before open_date' AS check_description, (SELECT count(*) FROM fact_requisition WHERE close_date < open_date) AS bad_row_count
  UNION ALL SELECT '5A.2', 'fact_requisition', 'status = Closed but close_date is NULL', (SELECT count(*) FROM fact_requisition WHERE status = 'Closed' AND close_date IS NULL)
  UNION ALL SELECT '5A.3', 'fact_offer', 'time_to_accept_days is negative', (SELECT count(*) FROM fact_offer WHERE time_to_accept_days < 0)
  UNION ALL SELECT '5A.4', 'fact_hire_hris', 'termination_date before start_date', (SELECT count(*) FROM fact_hire_hris WHERE termination_date < start_date)
  UNION ALL SELECT '5A.5', 'fact_hire_hris', 'early_attrition_90d_flag = 1 but termination_date is NULL', (SELECT count(*) FROM fact_hire_hris WHERE early_attrition_90d_flag AND termination_date IS NULL)
  UNION ALL SELECT '5A.6', 'dim_campaign', 'end_date before start_date', (SELECT count(*) FROM dim_campaign WHERE end_date < start_date)
) t ORDER BY bad_row_count DESC, check_id
