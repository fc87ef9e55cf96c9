-- One profiling summary row per raw table: volume, key quality, orphans and rule violations.
WITH counts AS (
  SELECT 'dim_source' AS table_name, count(*) AS row_count FROM dim_source
  UNION ALL SELECT 'dim_role' AS table_name, count(*) AS row_count FROM dim_role
  UNION ALL SELECT 'dim_facility' AS table_name, count(*) AS row_count FROM dim_facility
  UNION ALL SELECT 'dim_recruiter' AS table_name, count(*) AS row_count FROM dim_recruiter
  UNION ALL SELECT 'dim_campaign' AS table_name, count(*) AS row_count FROM dim_campaign
  UNION ALL SELECT 'fact_candidate' AS table_name, count(*) AS row_count FROM fact_candidate
  UNION ALL SELECT 'fact_requisition' AS table_name, count(*) AS row_count FROM fact_requisition
  UNION ALL SELECT 'fact_application' AS table_name, count(*) AS row_count FROM fact_application
  UNION ALL SELECT 'fact_offer' AS table_name, count(*) AS row_count FROM fact_offer
  UNION ALL SELECT 'fact_hire_hris' AS table_name, count(*) AS row_count FROM fact_hire_hris
  UNION ALL SELECT 'fact_stage_event' AS table_name, count(*) AS row_count FROM fact_stage_event
  UNION ALL SELECT 'fact_job_board_daily' AS table_name, count(*) AS row_count FROM fact_job_board_daily),
pk AS (
  SELECT 'dim_source' AS table_name, count(*) FILTER (WHERE source_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(source_id, ' ') = '') AS blank_pk, count(source_id) - count(DISTINCT source_id) AS duplicate_pk FROM dim_source
  UNION ALL SELECT 'dim_role' AS table_name, count(*) FILTER (WHERE role_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(role_id, ' ') = '') AS blank_pk, count(role_id) - count(DISTINCT role_id) AS duplicate_pk FROM dim_role
  UNION ALL SELECT 'dim_facility' AS table_name, count(*) FILTER (WHERE facility_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(facility_id, ' ') = '') AS blank_pk, count(facility_id) - count(DISTINCT facility_id) AS duplicate_pk FROM dim_facility
  UNION ALL SELECT 'dim_recruiter' AS table_name, count(*) FILTER (WHERE recruiter_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(recruiter_id, ' ') = '') AS blank_pk, count(recruiter_id) - count(DISTINCT recruiter_id) AS duplicate_pk FROM dim_recruiter
  UNION ALL SELECT 'dim_campaign' AS table_name, count(*) FILTER (WHERE campaign_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(campaign_id, ' ') = '') AS blank_pk, count(campaign_id) - count(DISTINCT campaign_id) AS duplicate_pk FROM dim_campaign
  UNION ALL SELECT 'fact_candidate' AS table_name, count(*) FILTER (WHERE candidate_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(candidate_id, ' ') = '') AS blank_pk, count(candidate_id) - count(DISTINCT candidate_id) AS duplicate_pk FROM fact_candidate
  UNION ALL SELECT 'fact_requisition' AS table_name, count(*) FILTER (WHERE req_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(req_id, ' ') = '') AS blank_pk, count(req_id) - count(DISTINCT req_id) AS duplicate_pk FROM fact_requisition
  UNION ALL SELECT 'fact_application' AS table_name, count(*) FILTER (WHERE application_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(application_id, ' ') = '') AS blank_pk, count(application_id) - count(DISTINCT application_id) AS duplicate_pk FROM fact_application
  UNION ALL SELECT 'fact_offer' AS table_name, count(*) FILTER (WHERE offer_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(offer_id, ' ') = '') AS blank_pk, count(offer_id) - count(DISTINCT offer_id) AS duplicate_pk FROM fact_offer
  UNION ALL SELECT 'fact_hire_hris' AS table_name, count(*) FILTER (WHERE hire_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(hire_id, ' ') = '') AS blank_pk, count(hire_id) - count(DISTINCT hire_id) AS duplicate_pk FROM fact_hire_hris
  UNION ALL SELECT 'fact_stage_event' AS table_name, count(*) FILTER (WHERE stage_event_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(stage_event_id, ' ') = '') AS blank_pk, count(stage_event_id) - count(DISTINCT stage_event_id) AS duplicate_pk FROM fact_stage_event
  UNION ALL SELECT 'fact_job_board_daily', count(*) FILTER (WHERE activity_date IS NULL OR source_id IS NULL OR campaign_id IS NULL), 0,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT coalesce(CAST(activity_date AS VARCHAR), ''), coalesce(source_id, ''), coalesce(campaign_id, '') FROM fact_job_board_daily) d)
  FROM fact_job_board_daily),
orphans AS (SELECT table_name, sum(n) AS orphan_rows FROM (
  SELECT 'fact_requisition' AS table_name, count(*) AS n FROM fact_requisition c WHERE c.facility_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_facility p WHERE p.facility_id = c.facility_id)
  UNION ALL SELECT 'fact_requisition' AS table_name, count(*) AS n FROM fact_requisition c WHERE c.role_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_role p WHERE p.role_id = c.role_id)
  UNION ALL SELECT 'fact_requisition' AS table_name, count(*) AS n FROM fact_requisition c WHERE c.recruiter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_recruiter p WHERE p.recruiter_id = c.recruiter_id)
  UNION ALL SELECT 'fact_offer' AS table_name, count(*) AS n FROM fact_offer c WHERE c.application_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_application p WHERE p.application_id = c.application_id)
  UNION ALL SELECT 'fact_application' AS table_name, count(*) AS n FROM fact_application c WHERE c.candidate_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_candidate p WHERE p.candidate_id = c.candidate_id)
  UNION ALL SELECT 'fact_application' AS table_name, count(*) AS n FROM fact_application c WHERE c.req_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_requisition p WHERE p.req_id = c.req_id)
  UNION ALL SELECT 'fact_application' AS table_name, count(*) AS n FROM fact_application c WHERE c.source_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_source p WHERE p.source_id = c.source_id)
  UNION ALL SELECT 'fact_application' AS table_name, count(*) AS n FROM fact_application c WHERE c.campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_campaign p WHERE p.campaign_id = c.campaign_id)
  UNION ALL SELECT 'fact_hire_hris' AS table_name, count(*) AS n FROM fact_hire_hris c WHERE c.application_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_application p WHERE p.application_id = c.application_id)
  UNION ALL SELECT 'fact_stage_event' AS table_name, count(*) AS n FROM fact_stage_event c WHERE c.application_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_application p WHERE p.application_id = c.application_id)
  UNION ALL SELECT 'fact_stage_event' AS table_name, count(*) AS n FROM fact_stage_event c WHERE c.recruiter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_recruiter p WHERE p.recruiter_id = c.recruiter_id)
  UNION ALL SELECT 'fact_job_board_daily' AS table_name, count(*) AS n FROM fact_job_board_daily c WHERE c.source_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_source p WHERE p.source_id = c.source_id)
  UNION ALL SELECT 'fact_job_board_daily' AS table_name, count(*) AS n FROM fact_job_board_daily c WHERE c.campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_campaign p WHERE p.campaign_id = c.campaign_id)) o GROUP BY 1),
rules AS (SELECT table_name, sum(n) AS rule_violations FROM (
  SELECT 'fact_requisition' AS table_name, count(*) FILTER (WHERE close_date < open_date) + count(*) FILTER (WHERE status = 'Closed' AND close_date IS NULL) AS n FROM fact_requisition
  UNION ALL SELECT 'fact_offer', count(*) FILTER (WHERE time_to_accept_days < 0) FROM fact_offer
  UNION ALL SELECT 'fact_hire_hris', count(*) FILTER (WHERE termination_date < start_date) + count(*) FILTER (WHERE early_attrition_90d_flag AND termination_date IS NULL) FROM fact_hire_hris
  UNION ALL SELECT 'dim_campaign', count(*) FILTER (WHERE end_date < start_date) FROM dim_campaign) r GROUP BY 1)
SELECT c.table_name, CAST(c.row_count AS BIGINT) AS row_count, CAST(pk.null_pk AS BIGINT) AS null_pk, CAST(pk.blank_pk AS BIGINT) AS blank_pk,
       CAST(pk.duplicate_pk AS BIGINT) AS duplicate_pk, CAST(coalesce(o.orphan_rows, 0) AS BIGINT) AS orphan_rows,
       CAST(coalesce(r.rule_violations, 0) AS BIGINT) AS rule_violations
FROM counts c LEFT JOIN pk USING (table_name) LEFT JOIN orphans o USING (table_name) LEFT JOIN rules r USING (table_name)
ORDER BY c.table_name
