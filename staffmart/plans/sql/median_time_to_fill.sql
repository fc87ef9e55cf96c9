-- Exact median days to fill per close month.
SELECT CAST(date_trunc('month', close_date) AS DATE) AS month_start_date, CAST(count(*) AS BIGINT) AS reqs_closed,
       CAST(quantile_cont(close_date - open_date, 0.5) AS DECIMAL(10,2)) AS median_time_to_fill_days
FROM fact_requisition WHERE open_date IS NOT NULL AND close_date IS NOT NULL GROUP BY 1 ORDER BY 1
