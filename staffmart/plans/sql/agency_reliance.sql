-- Share of hires sourced through agencies per month.
WITH ea AS (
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
m AS (SELECT month_start_date, sum(hires) AS hires, sum(CASE WHEN source_type = 'Agency' THEN hires ELSE 0 END) AS agency FROM quality GROUP BY 1)
SELECT month_start_date, CAST(hires AS BIGINT) AS hires, CAST(agency AS BIGINT) AS agency_hires, CASE WHEN (hires) > 0 THEN CAST(CAST((2 * CAST(agency AS HUGEINT) * 10000 + (hires)) // (2 * (hires)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END AS agency_reliance_rate
FROM m ORDER BY month_start_date
