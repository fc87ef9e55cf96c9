-- Headline figures for 2026-03.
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
  FROM open_counts s LEFT JOIN ttf t USING (month_start_date) LEFT JOIN offers o USING (month_start_date) LEFT JOIN sla q USING (month_start_date)),
spend AS (
  SELECT CAST(date_trunc('month', activity_date) AS DATE) AS month_start_date, source_id, campaign_id,
         CAST(sum(impressions) AS BIGINT) AS total_impressions, CAST(sum(clicks) AS BIGINT) AS total_clicks,
         CAST(sum(apply_starts) AS BIGINT) AS total_apply_starts, CAST(sum(applications_completed) AS BIGINT) AS total_applications,
         CAST(sum(spend_usd) AS DECIMAL(18,2)) AS total_spend_usd
  FROM fact_job_board_daily GROUP BY 1, 2, 3),
offer_pairs AS (
  SELECT CAST(date_trunc('month', o.offer_date) AS DATE) AS month_start_date, a.source_id, a.campaign_id, count(*) AS total_offers
  FROM fact_offer o JOIN fact_application a ON a.application_id = o.application_id
  WHERE o.offer_date IS NOT NULL GROUP BY 1, 2, 3),
hire_pairs AS (
  SELECT CAST(date_trunc('month', h.start_date) AS DATE) AS month_start_date, a.source_id, a.campaign_id, count(*) AS total_hires
  FROM fact_hire_hris h JOIN fact_application a ON a.application_id = h.application_id
  WHERE h.start_date IS NOT NULL GROUP BY 1, 2, 3),
mart AS (
  SELECT s.month_start_date, coalesce(s.source_id, 'UNKNOWN') AS source_id, coalesce(s.campaign_id, 'UNKNOWN') AS campaign_id,
         s.total_impressions, s.total_clicks, s.total_apply_starts, s.total_applications, s.total_spend_usd,
         CAST(coalesce(o.total_offers, 0) AS BIGINT) AS total_offers, CAST(coalesce(h.total_hires, 0) AS BIGINT) AS total_hires,
         CASE WHEN (s.total_applications) > 0 AND (s.total_spend_usd) IS NOT NULL THEN CAST(CAST(sign(CAST((s.total_spend_usd) * 100 AS HUGEINT)) * ((2 * abs(CAST((s.total_spend_usd) * 100 AS HUGEINT)) * 1 + (s.total_applications)) // (2 * (s.total_applications))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS cost_per_application,
         CASE WHEN (coalesce(h.total_hires, 0)) > 0 AND (s.total_spend_usd) IS NOT NULL THEN CAST(CAST(sign(CAST((s.total_spend_usd) * 100 AS HUGEINT)) * ((2 * abs(CAST((s.total_spend_usd) * 100 AS HUGEINT)) * 1 + (coalesce(h.total_hires, 0))) // (2 * (coalesce(h.total_hires, 0)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS cost_per_hire
  FROM spend s
  LEFT JOIN offer_pairs o ON o.month_start_date = s.month_start_date AND o.source_id = s.source_id AND o.campaign_id = s.campaign_id
  LEFT JOIN hire_pairs h ON h.month_start_date = s.month_start_date AND h.source_id = s.source_id AND h.campaign_id = s.campaign_id),
ea AS (
  SELECT CAST(date_trunc('month', h.start_date) AS DATE) AS month_start_date, coalesce(a.source_id, 'UNKNOWN') AS source_id, count(*) AS hires,
         count(*) FILTER (WHERE h.early_attrition_90d_flag) AS early, sum(h.performance_rating_6mo) AS rating_sum,
         count(h.performance_rating_6mo) AS rating_n
  FROM fact_hire_hris h JOIN fact_application a ON a.application_id = h.application_id
  WHERE h.start_date IS NOT NULL GROUP BY 1, 2),
od AS (
  SELECT CAST(date_trunc('month', o.offer_date) AS DATE) AS month_start_date, coalesce(a.source_id, 'UNKNOWN') AS source_id, count(*) AS offers,
         count(*) FILTER (WHERE o.offer_status = 'Declined') AS declined
  FROM fact_offer o JOIN fact_application a ON a.application_id = o.application_id
  WHERE o.offer_date IS NOT NULL GROUP BY 1, 2),
quality AS (
  SELECT k.month_start_date, k.source_id, s.source_type, s.channel, s.is_paid,
         CAST(coalesce(ea.hires, 0) AS BIGINT) AS hires, CAST(coalesce(ea.early, 0) AS BIGINT) AS early_attrition_hires_90d,
         CASE WHEN (ea.hires) > 0 THEN CAST(CAST((2 * CAST(ea.early AS HUGEINT) * 10000 + (ea.hires)) // (2 * (ea.hires)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END AS early_attrition_rate_90d,
         CAST(coalesce(od.offers, 0) AS BIGINT) AS offers, CAST(coalesce(od.declined, 0) AS BIGINT) AS declined_offers,
         CASE WHEN (od.offers) > 0 THEN CAST(CAST((2 * CAST(od.declined AS HUGEINT) * 10000 + (od.offers)) // (2 * (od.offers)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END AS offer_decline_rate,
         CASE WHEN (ea.rating_n) > 0 AND (ea.rating_sum) IS NOT NULL THEN CAST(CAST(sign(CAST((ea.rating_sum) * 10000 AS HUGEINT)) * ((2 * abs(CAST((ea.rating_sum) * 10000 AS HUGEINT)) * 1 + (ea.rating_n)) // (2 * (ea.rating_n))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(9,4)) END AS avg_performance_rating_6mo
  FROM (SELECT month_start_date, source_id FROM ea UNION SELECT month_start_date, source_id FROM od) k
  LEFT JOIN ea ON ea.month_start_date = k.month_start_date AND ea.source_id = k.source_id
  LEFT JOIN od ON od.month_start_date = k.month_start_date AND od.source_id = k.source_id
  LEFT JOIN dim_source s ON s.source_id = k.source_id),
med AS (SELECT CAST(quantile_cont(close_date - open_date, 0.5) AS DECIMAL(10,2)) AS m FROM fact_requisition
        WHERE open_date IS NOT NULL AND close_date IS NOT NULL AND CAST(date_trunc('month', close_date) AS DATE) = DATE '2026-03-01'),
cm AS (SELECT month_start_date, sum(total_spend_usd) AS sp, sum(total_hires) AS h FROM mart GROUP BY 1),
cph AS (SELECT CASE WHEN (h) > 0 AND (sp) IS NOT NULL THEN CAST(CAST(sign(CAST((sp) * 100 AS HUGEINT)) * ((2 * abs(CAST((sp) * 100 AS HUGEINT)) * 1 + (h)) // (2 * (h))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS c FROM cm WHERE month_start_date <= DATE '2026-03-01' AND h > 0 AND sp IS NOT NULL
        ORDER BY month_start_date DESC LIMIT 1),
ag AS (SELECT sum(hires) AS h, sum(CASE WHEN source_type = 'Agency' THEN hires ELSE 0 END) AS a FROM quality WHERE month_start_date <= DATE '2026-03-01')
SELECT DATE '2026-03-01' AS as_of_month,
       (SELECT open_reqs_month_end FROM health WHERE month_start_date = DATE '2026-03-01') AS open_reqs,
       (SELECT m FROM med) AS median_time_to_fill_days,
       (SELECT offer_accept_rate FROM health WHERE month_start_date = DATE '2026-03-01') AS offer_accept_rate,
       (SELECT sla_compliance_rate FROM health WHERE month_start_date = DATE '2026-03-01') AS sla_compliance_rate,
       (SELECT c FROM cph) AS cost_per_hire,
       (SELECT CASE WHEN (h) > 0 THEN CAST(CAST((2 * CAST(a AS HUGEINT) * 10000 + (h)) // (2 * (h)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END FROM ag) AS agency_reliance_rate
