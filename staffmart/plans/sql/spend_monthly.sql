-- Job-board totals per month, source and campaign as stored.
WITH spend AS (
  SELECT CAST(date_trunc('month', activity_date) AS DATE) AS month_start_date, source_id, campaign_id,
         CAST(sum(impressions) AS BIGINT) AS total_impressions, CAST(sum(clicks) AS BIGINT) AS total_clicks,
         CAST(sum(apply_starts) AS BIGINT) AS total_apply_starts, CAST(sum(applications_completed) AS BIGINT) AS total_applications,
         CAST(sum(spend_usd) AS DECIMAL(18,2)) AS total_spend_usd
  FROM fact_job_board_daily GROUP BY 1, 2, 3)
SELECT * FROM spend
