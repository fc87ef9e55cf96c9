-- Monthly enterprise health mart on the dense calendar.
WITH bounds AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT open_date AS d FROM fact_requisition UNION ALL SELECT close_date FROM fact_requisition
    UNION ALL SELECT offer_date FROM fact_offer UNION ALL SELECT CAST(event_ts AS DATE) FROM fact_stage_event) x
  WHERE d IS NOT NULL),
spine AS (
  SELECT CAST(m AS DATE) AS month_start_date, CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end_date
  FROM (SELECT unnest(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m
        FROM bounds WHERE lo IS NOT NULL) s),
open_counts AS (
  SELECT s.month_start_date, count(r.open_date) AS open_reqs_month_end
  FROM spine s LEFT JOIN fact_requisition r
    ON r.open_date <= s.month_end_date AND (r.close_date IS NULL OR r.close_date > s.month_end_date)
  GROUP BY s.month_start_date),
ttf AS (
  SELECT CAST(date_trunc('month', close_date) AS DATE) AS month_start_date, count(*) AS closed, sum(close_date - open_date) AS total_days
  FROM fact_requisition WHERE open_date IS NOT NULL AND close_date IS NOT NULL GROUP BY 1),
offers AS (
  SELECT CAST(date_trunc('month', offer_date) AS DATE) AS month_start_date, count(*) AS decided, count(*) FILTER (WHERE offer_status = 'Accepted') AS accepted
  FROM fact_offer WHERE offer_date IS NOT NULL AND offer_status IN ('Accepted', 'Declined') GROUP BY 1),
sla AS (
  SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month_start_date, count(*) AS events, count(*) FILTER (WHERE sla_met_flag) AS met
  FROM fact_stage_event WHERE event_ts IS NOT NULL AND sla_days_target IS NOT NULL AND days_in_previous_stage IS NOT NULL AND sla_met_flag IS NOT NULL GROUP BY 1),
health AS (
  SELECT s.month_start_date, CAST(s.open_reqs_month_end AS BIGINT) AS open_reqs_month_end,
         CAST(coalesce(t.closed, 0) AS BIGINT) AS reqs_closed_in_month, CASE WHEN (t.closed) > 0 AND (t.total_days) IS NOT NULL THEN CAST(CAST(sign(CAST(t.total_days AS HUGEINT)) * ((2 * abs(CAST(t.total_days AS HUGEINT)) * 100 + (t.closed)) // (2 * (t.closed))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_time_to_fill_days,
         CAST(coalesce(o.decided, 0) AS BIGINT) AS offers_decided_in_month, CAST(coalesce(o.accepted, 0) AS BIGINT) AS offers_accepted_in_month,
         CASE WHEN (o.decided) > 0 THEN CAST(CAST((2 * CAST(o.accepted AS HUGEINT) * 10000 + (o.decided)) // (2 * (o.decided)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END AS offer_accept_rate,
         CAST(coalesce(q.events, 0) AS BIGINT) AS sla_events_in_month, CAST(coalesce(q.met, 0) AS BIGINT) AS sla_met_in_month,
         CASE WHEN (q.events) > 0 THEN CAST(CAST((2 * CAST(q.met AS HUGEINT) * 10000 + (q.events)) // (2 * (q.events)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END AS sla_compliance_rate
  FROM open_counts s LEFT JOIN ttf t USING (month_start_date) LEFT JOIN offers o USING (month_start_date) LEFT JOIN sla q USING (month_start_date))
SELECT * FROM health ORDER BY month_start_date
