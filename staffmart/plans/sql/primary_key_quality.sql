-- NULL, blank and duplicate values of each table's single-column key, worst first.
SELECT table_name, pk_column, CAST(total_rows AS BIGINT) AS total_rows, CAST(null_pk AS BIGINT) AS null_pk,
       CAST(blank_pk AS BIGINT) AS blank_pk, CAST(duplicate_pk AS BIGINT) AS duplicate_pk FROM (
  SELECT 'dim_source' AS table_name, 'source_id' AS pk_column, count(*) AS total_rows, count(*) FILTER (WHERE source_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(source_id, ' ') = '') AS blank_pk, count(source_id) - count(DISTINCT source_id) AS duplicate_pk FROM dim_source
  UNION ALL
  SELECT 'dim_role' AS table_name, 'role_id' AS pk_column, count(*) AS total_rows, count(*) FILTER (WHERE role_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(role_id, ' ') = '') AS blank_pk, count(role_id) - count(DISTINCT role_id) AS duplicate_pk FROM dim_role
  UNION ALL
  SELECT 'dim_facility' AS table_name, 'facility_id' AS pk_column, count(*) AS total_rows, count(*) FILTER (WHERE facility_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(facility_id, ' ') = '') AS blank_pk, count(facility_id) - count(DISTINCT facility_id) AS duplicate_pk FROM dim_facility
  UNION ALL
  SELECT 'dim_recruiter' AS table_name, 'recruiter_id' AS pk_column, count(*) AS total_rows, count(*) FILTER (WHERE recruiter_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(recruiter_id, ' ') = '') AS blank_pk, count(recruiter_id) - count(DISTINCT recruiter_id) AS duplicate_pk FROM dim_recruiter
  UNION ALL
  SELECT 'dim_campaign' AS table_name, 'campaign_id' AS pk_column, count(*) AS total_rows, count(*) FILTER (WHERE campaign_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(campaign_id, ' ') = '') AS blank_pk, count(campaign_id) - count(DISTINCT campaign_id) AS duplicate_pk FROM dim_campaign
  UNION ALL
  SELECT 'fact_candidate' AS table_name, 'candidate_id' AS pk_column, count(*) AS total_rows, count(*) FILTER (WHERE candidate_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(candidate_id, ' ') = '') AS blank_pk, count(candidate_id) - count(DISTINCT candidate_id) AS duplicate_pk FROM fact_candidate
  UNION ALL
  SELECT 'fact_requisition' AS table_name, 'req_id' AS pk_column, count(*) AS total_rows, count(*) FILTER (WHERE req_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(req_id, ' ') = '') AS blank_pk, count(req_id) - count(DISTINCT req_id) AS duplicate_pk FROM fact_requisition
  UNION ALL
  SELECT 'fact_application' AS table_name, 'application_id' AS pk_column, count(*) AS total_rows, count(*) FILTER (WHERE application_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(application_id, ' ') = '') AS blank_pk, count(application_id) - count(DISTINCT application_id) AS duplicate_pk FROM fact_application
  UNION ALL
  SELECT 'fact_offer' AS table_name, 'offer_id' AS pk_column, count(*) AS total_rows, count(*) FILTER (WHERE offer_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(offer_id, ' ') = '') AS blank_pk, count(offer_id) - count(DISTINCT offer_id) AS duplicate_pk FROM fact_offer
  UNION ALL
  SELECT 'fact_hire_hris' AS table_name, 'hire_id' AS pk_column, count(*) AS total_rows, count(*) FILTER (WHERE hire_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(hire_id, ' ') = '') AS blank_pk, count(hire_id) - count(DISTINCT hire_id) AS duplicate_pk FROM fact_hire_hris
  UNION ALL
  SELECT 'fact_stage_event' AS table_name, 'stage_event_id' AS pk_column, count(*) AS total_rows, count(*) FILTER (WHERE stage_event_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(stage_event_id, ' ') = '') AS blank_pk, count(stage_event_id) - count(DISTINCT stage_event_id) AS duplicate_pk FROM fact_stage_event
) t ORDER BY duplicate_pk DESC, null_pk DESC, blank_pk DESC, total_rows DESC, table_name
