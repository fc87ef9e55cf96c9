-- Completeness of the HR hire fields behind attrition KPIs.
SELECT 'fact_hire_hris' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CASE WHEN (count(*)) > 0 THEN CAST(CAST((2 * CAST(count(*) FILTER (WHERE start_date IS NULL) AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS percentage_null_start_date,
       CASE WHEN (count(*)) > 0 THEN CAST(CAST((2 * CAST(count(*) FILTER (WHERE early_attrition_90d_flag IS NULL) AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS percentage_null_early_attrition_flag
FROM fact_hire_hris
