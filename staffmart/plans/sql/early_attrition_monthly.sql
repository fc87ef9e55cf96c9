-- Hires, early leavers and mean rating per start month and source.
WITH ea AS (
  SELECT CAST(date_trunc('month', h.start_date) AS DATE) AS month_start_date, coalesce(a.source_id, 'UNKNOWN') AS source_id, count(*) AS hires,
         count(*) FILTER (WHERE h.early_attrition_90d_flag) AS early, sum(h.performance_rating_6mo) AS rating_sum,
         count(h.performance_rating_6mo) AS rating_n
  FROM fact_hire_hris h JOIN fact_application a ON a.application_id = h.application_id
  WHERE h.start_date IS NOT NULL GROUP BY 1, 2)
SELECT month_start_date, source_id, CAST(hires AS BIGINT) AS hires, CAST(early AS BIGINT) AS early_attrition_hires_90d,
       CASE WHEN (hires) > 0 THEN CAST(CAST((2 * CAST(early AS HUGEINT) * 10000 + (hires)) // (2 * (hires)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END AS early_attrition_rate_90d,
       CASE WHEN (rating_n) > 0 AND (rating_sum) IS NOT NULL THEN CAST(CAST(sign(CAST((rating_sum) * 10000 AS HUGEINT)) * ((2 * abs(CAST((rating_sum) * 10000 AS HUGEINT)) * 1 + (rating_n)) // (2 * (rating_n))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(9,4)) END AS avg_performance_rating_6mo
FROM ea
