-- Conformed specialty dimension with an Unknown member.
WITH specialty_groups AS (SELECT upper(label) AS specialty_name_upper, min(label) AS specialty_name, min(note) AS source_notes FROM (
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
  UNION ALL SELECT (SELECT count(*) FROM specialty_members) + 1, 'Unknown', 'UNKNOWN', true, 'System row for NULL/unmapped specialties')
SELECT * FROM dim_specialty ORDER BY specialty_key
