-- Conformed recruiter dimension with region keys and an Unknown member.
WITH region_groups AS (SELECT upper(label) AS region_name_upper, min(label) AS region_name, min(note) AS source_notes FROM (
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
         NULL, NULL, NULL, NULL, true, 'System row for NULL/unmapped recruiters')
SELECT * FROM dim_recruiter_conformed ORDER BY recruiter_key
