-- Completeness of the requisition fields behind backlog and time-to-fill.
SELECT 'fact_requisition' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CASE WHEN (count(*)) > 0 THEN CAST(CAST((2 * CAST(count(*) FILTER (WHERE open_date IS NULL) AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS percentage_null_open_date,
       CASE WHEN (count(*)) > 0 THEN CAST(CAST((2 * CAST(count(*) FILTER (WHERE close_date IS NULL) AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS percentage_null_close_date,
       CASE WHEN (count(*)) > 0 THEN CAST(CAST((2 * CAST(count(*) FILTER (WHERE recruiter_id IS NULL) AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS percentage_null_recruiter_id,
       CASE WHEN (count(*)) > 0 THEN CAST(CAST((2 * CAST(count(*) FILTER (WHERE trim(recruiter_id, ' ') = '') AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS percentage_blank_recruiter_id,
       CASE WHEN (count(*)) > 0 THEN CAST(CAST((2 * CAST(count(*) FILTER (WHERE role_id IS NULL) AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS percentage_null_role_id,
       CASE WHEN (count(*)) > 0 THEN CAST(CAST((2 * CAST(count(*) FILTER (WHERE facility_id IS NULL) AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS percentage_null_facility_id
FROM fact_requisition
