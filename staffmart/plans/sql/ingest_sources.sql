-- Rows read and declared column count per raw table.
SELECT 'dim_source' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 4 AS column_count FROM dim_source
UNION ALL SELECT 'dim_role', count(*), 3 FROM dim_role
UNION ALL SELECT 'dim_facility', count(*), 3 FROM dim_facility
UNION ALL SELECT 'dim_recruiter', count(*), 7 FROM dim_recruiter
UNION ALL SELECT 'dim_campaign', count(*), 5 FROM dim_campaign
UNION ALL SELECT 'fact_candidate', count(*), 4 FROM fact_candidate
UNION ALL SELECT 'fact_requisition', count(*), 8 FROM fact_requisition
UNION ALL SELECT 'fact_application', count(*), 6 FROM fact_application
UNION ALL SELECT 'fact_offer', count(*), 7 FROM fact_offer
UNION ALL SELECT 'fact_hire_hris', count(*), 6 FROM fact_hire_hris
UNION ALL SELECT 'fact_stage_event', count(*), 11 FROM fact_stage_event
UNION ALL SELECT 'fact_job_board_daily', count(*), 8 FROM fact_job_board_daily
