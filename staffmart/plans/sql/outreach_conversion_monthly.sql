-- Of the people first contacted for a requisition in a month, how many then applied to it.
WITH contacts AS (
  SELECT candidate_id, req_id, CAST(min(outreach_ts) AS DATE) AS contacted FROM fact_outreach_event
  WHERE trim(candidate_id, ' ') <> '' AND trim(req_id, ' ') <> '' AND outreach_ts IS NOT NULL GROUP BY 1, 2),
flags AS (
  SELECT contacted,
         EXISTS (SELECT 1 FROM fact_application a WHERE a.candidate_id = c.candidate_id AND a.req_id = c.req_id AND a.apply_date < c.contacted) AS earlier,
         EXISTS (SELECT 1 FROM fact_application a WHERE a.candidate_id = c.candidate_id AND a.req_id = c.req_id AND a.apply_date >= c.contacted) AS later
  FROM contacts c),
months AS (
  SELECT CAST(date_trunc('month', contacted) AS DATE) AS month_start_date, count(*) AS contacts,
         count(*) FILTER (WHERE earlier) AS already_applied, count(*) FILTER (WHERE later AND NOT earlier) AS applied_after
  FROM flags GROUP BY 1)
SELECT *, CASE WHEN (contacts - already_applied) > 0 THEN CAST(CAST((2 * CAST(applied_after AS HUGEINT) * 10000 + (contacts - already_applied)) // (2 * (contacts - already_applied)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END AS conversion_rate FROM months
