-- Hires, hire share, spend and cost per hire by source type.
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
h AS (SELECT source_type, sum(hires) AS hires FROM quality GROUP BY 1),
sp AS (SELECT s.source_type, sum(m.total_spend_usd) AS spend FROM mart m LEFT JOIN dim_source s ON s.source_id = m.source_id GROUP BY 1),
k AS (SELECT source_type FROM h UNION SELECT source_type FROM sp),
tot AS (SELECT sum(hires) AS total FROM quality)
SELECT k.source_type, CAST(coalesce(h.hires, 0) AS BIGINT) AS hires, CASE WHEN (tot.total) > 0 THEN CAST(CAST((2 * CAST(coalesce(h.hires, 0) AS HUGEINT) * 10000 + (tot.total)) // (2 * (tot.total)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END AS hire_share,
       CAST(sp.spend AS DECIMAL(18,2)) AS total_spend_usd, CASE WHEN (coalesce(h.hires, 0)) > 0 AND (sp.spend) IS NOT NULL THEN CAST(CAST(sign(CAST((sp.spend) * 100 AS HUGEINT)) * ((2 * abs(CAST((sp.spend) * 100 AS HUGEINT)) * 1 + (coalesce(h.hires, 0))) // (2 * (coalesce(h.hires, 0)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS cost_per_hire
FROM k LEFT JOIN h ON h.source_type IS NOT DISTINCT FROM k.source_type
       LEFT JOIN sp ON sp.source_type IS NOT DISTINCT FROM k.source_type, tot
