-- Applications per apply month, source and campaign as stored.
SELECT CAST(date_trunc('month', apply_date) AS DATE) AS month_start_date, source_id, campaign_id, CAST(count(*) AS BIGINT) AS application_count
FROM fact_application GROUP BY 1, 2, 3
