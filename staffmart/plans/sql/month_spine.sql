-- Dense month calendar between the activity bounds.
WITH bounds AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT open_date AS d FROM fact_requisition UNION ALL SELECT close_date FROM fact_requisition
    UNION ALL SELECT offer_date FROM fact_offer UNION ALL SELECT CAST(event_ts AS DATE) FROM fact_stage_event) x
  WHERE d IS NOT NULL),
spine AS (
  SELECT CAST(m AS DATE) AS month_start_date, CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end_date
  FROM (SELECT unnest(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m
        FROM bounds WHERE lo IS NOT NULL) s)
SELECT month_start_date, month_end_date FROM spine ORDER BY month_start_date
