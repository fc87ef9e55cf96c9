-- Monthly funnel of applications by source and stage.
WITH apps AS (
  SELECT DISTINCT CAST(date_trunc('month', apply_date) AS DATE) AS month_start_date, coalesce(source_id, 'UNKNOWN') AS source_id, application_id
  FROM fact_application WHERE apply_date IS NOT NULL AND application_id IS NOT NULL),
sizes AS (SELECT month_start_date, source_id, count(*) AS cohort_applications FROM apps GROUP BY 1, 2),
reached AS (
  SELECT month_start_date, source_id, to_stage AS stage, count(DISTINCT application_id) AS applications_reached
  FROM apps JOIN fact_stage_event e USING (application_id) WHERE to_stage IS NOT NULL GROUP BY 1, 2, 3)
SELECT month_start_date, source_id, stage, cohort_applications, applications_reached,
       CASE WHEN (cohort_applications) > 0 THEN CAST(CAST((2 * CAST(applications_reached AS HUGEINT) * 10000 + (cohort_applications)) // (2 * (cohort_applications)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END AS reach_rate
FROM reached JOIN sizes USING (month_start_date, source_id)
