-- Conformed region dimension with an Unknown member.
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
  UNION ALL SELECT (SELECT count(*) FROM region_members) + 1, 'Unknown', 'UNKNOWN', true, 'System row for NULL/unmapped regions')
SELECT * FROM dim_region ORDER BY region_key
