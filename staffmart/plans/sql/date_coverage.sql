-- Earliest and latest value of up to three date columns per table; slot 1 as a timestamp.
SELECT 'fact_requisition' AS table_name, CAST(min(open_date) AS TIMESTAMP) AS date_1_min, CAST(max(open_date) AS TIMESTAMP) AS date_1_max,
       min(close_date) AS date_2_min, max(close_date) AS date_2_max, min(target_start_date) AS date_3_min, max(target_start_date) AS date_3_max FROM fact_requisition
UNION ALL SELECT 'fact_offer', CAST(min(offer_date) AS TIMESTAMP), CAST(max(offer_date) AS TIMESTAMP), min(proposed_start_date), max(proposed_start_date), NULL, NULL FROM fact_offer
UNION ALL SELECT 'fact_hire_hris', CAST(min(start_date) AS TIMESTAMP), CAST(max(start_date) AS TIMESTAMP), min(termination_date), max(termination_date), NULL, NULL FROM fact_hire_hris
UNION ALL SELECT 'fact_stage_event', min(event_ts), max(event_ts), NULL, NULL, NULL, NULL FROM fact_stage_event
UNION ALL SELECT 'fact_job_board_daily', CAST(min(activity_date) AS TIMESTAMP), CAST(max(activity_date) AS TIMESTAMP), NULL, NULL, NULL, NULL FROM fact_job_board_daily
UNION ALL SELECT 'fact_application', CAST(min(apply_date) AS TIMESTAMP), CAST(max(apply_date) AS TIMESTAMP), NULL, NULL, NULL, NULL FROM fact_application
UNION ALL SELECT 'fact_candidate', CAST(min(lead_create_date) AS TIMESTAMP), CAST(max(lead_create_date) AS TIMESTAMP), NULL, NULL, NULL, NULL FROM fact_candidate
UNION ALL SELECT 'dim_campaign', CAST(min(start_date) AS TIMESTAMP), CAST(max(start_date) AS TIMESTAMP), min(end_date), max(end_date), NULL, NULL FROM dim_campaign
UNION ALL SELECT 'dim_recruiter', CAST(min(hire_date) AS TIMESTAMP), CAST(max(hire_date) AS TIMESTAMP), NULL, NULL, NULL, NULL FROM dim_recruiter
