-- Missing parts and duplicates of the job-board (date, source, campaign) key; NULL parts count as ''.
SELECT 'fact_job_board_daily' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE activity_date IS NULL OR source_id IS NULL OR campaign_id IS NULL) AS BIGINT) AS null_in_composite_key,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT coalesce(CAST(activity_date AS VARCHAR), ''), coalesce(source_id, ''), coalesce(campaign_id, '') FROM fact_job_board_daily) d) AS BIGINT) AS duplicate_composite_key
FROM fact_job_board_daily
