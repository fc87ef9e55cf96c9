-- Closures and mean days to fill per close month.
WITH ttf AS (
  SELECT CAST(date_trunc('month', close_date) AS DATE) AS month_start_date, count(*) AS closed, sum(close_date - open_date) AS total_days
  FROM fact_requisition WHERE open_date IS NOT NULL AND close_date IS NOT NULL GROUP BY 1)
SELECT month_start_date, CAST(closed AS BIGINT) AS reqs_closed_in_month, CASE WHEN (closed) > 0 AND (total_days) IS NOT NULL THEN CAST(CAST(sign(CAST(total_days AS HUGEINT)) * ((2 * abs(CAST(total_days AS HUGEINT)) * 100 + (closed)) // (2 * (closed))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_time_to_fill_days
FROM ttf ORDER BY month_start_date
