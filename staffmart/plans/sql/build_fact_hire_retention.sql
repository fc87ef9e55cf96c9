-- Share of hires still employed 3, 6, 12 and 24 months after their start, per start month and source.
WITH hires AS (
  SELECT CAST(date_trunc('month', h.start_date) AS DATE) AS month_start_date, coalesce(a.source_id, 'UNKNOWN') AS source_id,
         m.months_after_start, h.termination_date, CAST(h.start_date + to_months(m.months_after_start) AS DATE) AS checkpoint
  FROM fact_hire_hris h JOIN fact_application a ON a.application_id = h.application_id,
       (SELECT unnest([3, 6, 12, 24]) AS months_after_start) m
  WHERE h.start_date IS NOT NULL),
counted AS (
  SELECT month_start_date, source_id, months_after_start, count(*) AS observed,
         count(*) FILTER (WHERE termination_date IS NULL OR termination_date > checkpoint) AS retained
  FROM hires WHERE checkpoint <= DATE '2026-03-31' GROUP BY 1, 2, 3)
SELECT month_start_date, source_id, CAST(months_after_start AS INTEGER) AS months_after_start, CAST(observed AS BIGINT) AS hires_observed,
       CAST(retained AS BIGINT) AS hires_retained,
       CAST((2 * retained * 10000 + observed) // (2 * observed) * 0.0001 AS DECIMAL(10,4)) AS retention_rate
FROM counted
