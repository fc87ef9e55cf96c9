-- Month-end backlog of the health, staffing-risk and capacity marts compared.
WITH bounds AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT open_date AS d FROM fact_requisition UNION ALL SELECT close_date FROM fact_requisition
    UNION ALL SELECT offer_date FROM fact_offer UNION ALL SELECT CAST(event_ts AS DATE) FROM fact_stage_event) x
  WHERE d IS NOT NULL),
spine AS (
  SELECT CAST(m AS DATE) AS month_start_date, CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end_date
  FROM (SELECT unnest(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m
        FROM bounds WHERE lo IS NOT NULL) s),
specialty_groups AS (SELECT upper(label) AS specialty_name_upper, min(label) AS specialty_name, min(note) AS source_notes FROM (
    SELECT NULLIF(trim(specialty, ' '), '') AS label, 'dim_role.specialty' AS note FROM dim_role
    UNION ALL SELECT NULLIF(trim(primary_specialty, ' '), '') AS label, 'fact_candidate.primary_specialty' AS note FROM fact_candidate
    UNION ALL SELECT NULLIF(trim(target_specialty, ' '), '') AS label, 'dim_campaign.target_specialty' AS note FROM dim_campaign
    UNION ALL SELECT NULLIF(trim(team_specialty_focus, ' '), '') AS label, 'dim_recruiter.team_specialty_focus' AS note FROM dim_recruiter
  ) x WHERE label IS NOT NULL GROUP BY 1),
specialty_members AS (
  SELECT CAST(row_number() OVER (ORDER BY specialty_name_upper) AS BIGINT) AS specialty_key, specialty_name, specialty_name_upper, false AS is_unknown, source_notes
  FROM specialty_groups),
dim_specialty AS (
  SELECT * FROM specialty_members
  UNION ALL SELECT (SELECT count(*) FROM specialty_members) + 1, 'Unknown', 'UNKNOWN', true, 'System row for NULL/unmapped specialties'),
region_groups AS (SELECT upper(label) AS region_name_upper, min(label) AS region_name, min(note) AS source_notes FROM (
    SELECT NULLIF(trim(region, ' '), '') AS label, 'dim_facility.region' AS note FROM dim_facility
    UNION ALL SELECT NULLIF(trim(region, ' '), '') AS label, 'dim_recruiter.region' AS note FROM dim_recruiter
    UNION ALL SELECT NULLIF(trim(region, ' '), '') AS label, 'fact_candidate.region' AS note FROM fact_candidate
    UNION ALL SELECT NULLIF(trim(region, ' '), '') AS label, 'dim_campaign.region' AS note FROM dim_campaign
  ) x WHERE label IS NOT NULL GROUP BY 1),
region_members AS (
  SELECT CAST(row_number() OVER (ORDER BY region_name_upper) AS BIGINT) AS region_key, region_name, region_name_upper, false AS is_unknown, source_notes
  FROM region_groups),
dim_region AS (
  SELECT * FROM region_members
  UNION ALL SELECT (SELECT count(*) FROM region_members) + 1, 'Unknown', 'UNKNOWN', true, 'System row for NULL/unmapped regions'),
recruiter_rows AS (
  SELECT NULLIF(trim(r.recruiter_id, ' '), '') AS recruiter_id, NULLIF(trim(r.recruiter_name, ' '), '') AS recruiter_name,
         NULLIF(trim(r.level, ' '), '') AS recruiter_level, NULLIF(trim(r.team_specialty_focus, ' '), '') AS team_specialty_focus,
         r.hire_date, r.capacity_target_open_reqs, g.region_key AS recruiter_region_key
  FROM dim_recruiter r LEFT JOIN region_members g ON g.region_name_upper = upper(NULLIF(trim(r.region, ' '), ''))
  WHERE NULLIF(trim(r.recruiter_id, ' '), '') IS NOT NULL),
recruiter_members AS (
  SELECT CAST(row_number() OVER (ORDER BY recruiter_id NULLS FIRST, recruiter_name NULLS FIRST, recruiter_level NULLS FIRST,
           team_specialty_focus NULLS FIRST, hire_date NULLS FIRST, capacity_target_open_reqs NULLS FIRST, recruiter_region_key NULLS FIRST) AS BIGINT) AS recruiter_key,
         recruiter_id, recruiter_name, recruiter_region_key, recruiter_level, team_specialty_focus, hire_date, capacity_target_open_reqs,
         false AS is_unknown, 'dim_recruiter' AS source_notes
  FROM recruiter_rows),
dim_recruiter_conformed AS (
  SELECT * FROM recruiter_members
  UNION ALL SELECT (SELECT count(*) FROM recruiter_members) + 1, 'Unknown', 'Unknown', (SELECT region_key FROM dim_region WHERE is_unknown),
         NULL, NULL, NULL, NULL, true, 'System row for NULL/unmapped recruiters'),
fac AS (
  SELECT f.facility_id, min(coalesce(g.region_key, (SELECT region_key FROM dim_region WHERE is_unknown))) AS region_key,
         coalesce(bool_or(coalesce(f.is_rural, false)), false) AS is_rural
  FROM dim_facility f LEFT JOIN region_members g ON g.region_name_upper = upper(NULLIF(trim(f.region, ' '), ''))
  WHERE f.facility_id IS NOT NULL GROUP BY 1),
rol AS (
  SELECT r.role_id, min(coalesce(g.specialty_key, (SELECT specialty_key FROM dim_specialty WHERE is_unknown))) AS specialty_key,
         coalesce(bool_or(coalesce(r.is_hard_to_fill, false)), false) AS is_hard_to_fill
  FROM dim_role r LEFT JOIN specialty_members g ON g.specialty_name_upper = upper(NULLIF(trim(r.specialty, ' '), ''))
  WHERE r.role_id IS NOT NULL GROUP BY 1),
rec AS (SELECT recruiter_id, min(recruiter_key) AS recruiter_key FROM recruiter_members GROUP BY 1),
creqs AS (
  SELECT q.*, coalesce(fac.region_key, (SELECT region_key FROM dim_region WHERE is_unknown)) AS region_key,
         coalesce(rol.specialty_key, (SELECT specialty_key FROM dim_specialty WHERE is_unknown)) AS specialty_key,
         coalesce(rec.recruiter_key, (SELECT recruiter_key FROM dim_recruiter_conformed WHERE is_unknown)) AS recruiter_key,
         coalesce(fac.is_rural, false) AS is_rural, coalesce(rol.is_hard_to_fill, false) AS is_hard_to_fill
  FROM fact_requisition q LEFT JOIN fac ON fac.facility_id = q.facility_id LEFT JOIN rol ON rol.role_id = q.role_id
  LEFT JOIN rec ON rec.recruiter_id = trim(q.recruiter_id, ' ')),
load AS (
  SELECT s.month_start_date, d.recruiter_key, d.recruiter_id, d.capacity_target_open_reqs, count(c.open_date) AS open_reqs
  FROM spine s CROSS JOIN dim_recruiter_conformed d
  LEFT JOIN creqs c ON c.recruiter_key = d.recruiter_key AND c.open_date <= s.month_end_date
       AND (c.close_date IS NULL OR c.close_date > s.month_end_date)
  GROUP BY 1, 2, 3, 4),
capacity AS (
  SELECT month_start_date, recruiter_key, recruiter_id, CAST(open_reqs AS BIGINT) AS open_reqs_month_end, capacity_target_open_reqs,
         CAST(open_reqs - capacity_target_open_reqs AS BIGINT) AS capacity_gap,
         coalesce(open_reqs > capacity_target_open_reqs, false) AS is_over_capacity
  FROM load),
open_counts AS (
  SELECT s.month_start_date, count(r.open_date) AS open_reqs_month_end
  FROM spine s LEFT JOIN fact_requisition r
    ON r.open_date <= s.month_end_date AND (r.close_date IS NULL OR r.close_date > s.month_end_date)
  GROUP BY s.month_start_date),
cells AS (
  SELECT s.month_start_date, count(*) AS n
  FROM spine s JOIN creqs c ON c.open_date <= s.month_end_date AND (c.close_date IS NULL OR c.close_date > s.month_end_date)
  GROUP BY 1),
cap AS (SELECT month_start_date, sum(open_reqs_month_end) AS n FROM capacity GROUP BY 1)
SELECT o.month_start_date, CAST(o.open_reqs_month_end AS BIGINT) AS health_open_reqs, CAST(coalesce(c.n, 0) AS BIGINT) AS risk_open_reqs,
       CAST(coalesce(p.n, 0) AS BIGINT) AS capacity_open_reqs,
       o.open_reqs_month_end = coalesce(c.n, 0) AND o.open_reqs_month_end = coalesce(p.n, 0) AS is_consistent
FROM open_counts o LEFT JOIN cells c USING (month_start_date) LEFT JOIN cap p USING (month_start_date) ORDER BY 1
