-- Row count of every raw table, largest first.
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'dim_source' AS table_name, count(*) AS row_count FROM dim_source
  UNION ALL SELECT 'dim_role', count(*) FROM dim_role
  UNION ALL SELECT 'dim_facility', count(*) FROM dim_facility
  UNION ALL SELECT 'dim_recruiter', count(*) FROM dim_recruiter
  UNION ALL SELECT 'dim_campaign', count(*) FROM dim_campaign
  UNION ALL SELECT 'fact_candidate', count(*) FROM fact_candidate
  UNION ALL SELECT 'fact_requisition', count(*) FROM fact_requisition
  UNION ALL SELECT 'fact_application', count(*) FROM fact_application
  UNION ALL SELECT 'fact_offer', count(*) FROM fact_offer
  UNION ALL SELECT 'fact_hire_hris', count(*) FROM fact_hire_hris
  UNION ALL SELECT 'fact_stage_event', count(*) FROM fact_stage_event
  UNION ALL SELECT 'fact_job_board_daily', count(*) FROM fact_job_board_daily
) t ORDER BY row_count DESC, table_name
