-- Rows, surplus copies, quarantined and clean rows of every source table.
SELECT 'dim_source' AS table_name, (SELECT count(*) FROM dim_source) AS row_count,
  (SELECT count(*) FROM dim_source) - count(*) AS repeated_rows,
  count(*) FILTER (WHERE bad) AS quarantined_rows, count(*) FILTER (WHERE NOT bad) AS clean_rows
FROM (SELECT coalesce(source_id IS NULL OR trim(source_id, ' ') = '', false)
    OR coalesce(count(*) OVER (PARTITION BY source_id) > 1, false) AS bad FROM (SELECT DISTINCT * FROM dim_source))
UNION ALL
SELECT 'dim_role' AS table_name, (SELECT count(*) FROM dim_role) AS row_count,
  (SELECT count(*) FROM dim_role) - count(*) AS repeated_rows,
  count(*) FILTER (WHERE bad) AS quarantined_rows, count(*) FILTER (WHERE NOT bad) AS clean_rows
FROM (SELECT coalesce(role_id IS NULL OR trim(role_id, ' ') = '', false)
    OR coalesce(count(*) OVER (PARTITION BY role_id) > 1, false) AS bad FROM (SELECT DISTINCT * FROM dim_role))
UNION ALL
SELECT 'dim_facility' AS table_name, (SELECT count(*) FROM dim_facility) AS row_count,
  (SELECT count(*) FROM dim_facility) - count(*) AS repeated_rows,
  count(*) FILTER (WHERE bad) AS quarantined_rows, count(*) FILTER (WHERE NOT bad) AS clean_rows
FROM (SELECT coalesce(facility_id IS NULL OR trim(facility_id, ' ') = '', false)
    OR coalesce(count(*) OVER (PARTITION BY facility_id) > 1, false) AS bad FROM (SELECT DISTINCT * FROM dim_facility))
UNION ALL
SELECT 'dim_recruiter' AS table_name, (SELECT count(*) FROM dim_recruiter) AS row_count,
  (SELECT count(*) FROM dim_recruiter) - count(*) AS repeated_rows,
  count(*) FILTER (WHERE bad) AS quarantined_rows, count(*) FILTER (WHERE NOT bad) AS clean_rows
FROM (SELECT coalesce(recruiter_id IS NULL OR trim(recruiter_id, ' ') = '', false)
    OR coalesce(count(*) OVER (PARTITION BY recruiter_id) > 1, false) AS bad FROM (SELECT DISTINCT * FROM dim_recruiter))
UNION ALL
SELECT 'dim_campaign' AS table_name, (SELECT count(*) FROM dim_campaign) AS row_count,
  (SELECT count(*) FROM dim_campaign) - count(*) AS repeated_rows,
  count(*) FILTER (WHERE bad) AS quarantined_rows, count(*) FILTER (WHERE NOT bad) AS clean_rows
FROM (SELECT coalesce(campaign_id IS NULL OR trim(campaign_id, ' ') = '', false)
    OR coalesce(count(*) OVER (PARTITION BY campaign_id) > 1, false)
    OR coalesce(end_date < start_date, false) AS bad FROM (SELECT DISTINCT * FROM dim_campaign))
UNION ALL
SELECT 'fact_candidate' AS table_name, (SELECT count(*) FROM fact_candidate) AS row_count,
  (SELECT count(*) FROM fact_candidate) - count(*) AS repeated_rows,
  count(*) FILTER (WHERE bad) AS quarantined_rows, count(*) FILTER (WHERE NOT bad) AS clean_rows
FROM (SELECT coalesce(candidate_id IS NULL OR trim(candidate_id, ' ') = '', false)
    OR coalesce(count(*) OVER (PARTITION BY candidate_id) > 1, false) AS bad FROM (SELECT DISTINCT * FROM fact_candidate))
UNION ALL
SELECT 'fact_requisition' AS table_name, (SELECT count(*) FROM fact_requisition) AS row_count,
  (SELECT count(*) FROM fact_requisition) - count(*) AS repeated_rows,
  count(*) FILTER (WHERE bad) AS quarantined_rows, count(*) FILTER (WHERE NOT bad) AS clean_rows
FROM (SELECT coalesce(req_id IS NULL OR trim(req_id, ' ') = '', false)
    OR coalesce(count(*) OVER (PARTITION BY req_id) > 1, false)
    OR coalesce(facility_id IS NOT NULL AND facility_id NOT IN (SELECT facility_id FROM dim_facility WHERE facility_id IS NOT NULL), false)
    OR coalesce(role_id IS NOT NULL AND role_id NOT IN (SELECT role_id FROM dim_role WHERE role_id IS NOT NULL), false)
    OR coalesce(recruiter_id IS NOT NULL AND recruiter_id NOT IN (SELECT recruiter_id FROM dim_recruiter WHERE recruiter_id IS NOT NULL), false)
    OR coalesce(close_date < open_date, false)
    OR coalesce(status = 'Closed' AND close_date IS NULL, false) AS bad FROM (SELECT DISTINCT * FROM fact_requisition))
UNION ALL
SELECT 'fact_application' AS table_name, (SELECT count(*) FROM fact_application) AS row_count,
  (SELECT count(*) FROM fact_application) - count(*) AS repeated_rows,
  count(*) FILTER (WHERE bad) AS quarantined_rows, count(*) FILTER (WHERE NOT bad) AS clean_rows
FROM (SELECT coalesce(application_id IS NULL OR trim(application_id, ' ') = '', false)
    OR coalesce(count(*) OVER (PARTITION BY application_id) > 1, false)
    OR coalesce(candidate_id IS NOT NULL AND candidate_id NOT IN (SELECT candidate_id FROM fact_candidate WHERE candidate_id IS NOT NULL), false)
    OR coalesce(req_id IS NOT NULL AND req_id NOT IN (SELECT req_id FROM fact_requisition WHERE req_id IS NOT NULL), false)
    OR coalesce(source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM dim_source WHERE source_id IS NOT NULL), false)
    OR coalesce(campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM dim_campaign WHERE campaign_id IS NOT NULL), false) AS bad FROM (SELECT DISTINCT * FROM fact_application))
UNION ALL
SELECT 'fact_offer' AS table_name, (SELECT count(*) FROM fact_offer) AS row_count,
  (SELECT count(*) FROM fact_offer) - count(*) AS repeated_rows,
  count(*) FILTER (WHERE bad) AS quarantined_rows, count(*) FILTER (WHERE NOT bad) AS clean_rows
FROM (SELECT coalesce(offer_id IS NULL OR trim(offer_id, ' ') = '', false)
    OR coalesce(count(*) OVER (PARTITION BY offer_id) > 1, false)
    OR coalesce(application_id IS NOT NULL AND application_id NOT IN (SELECT application_id FROM fact_application WHERE application_id IS NOT NULL), false)
    OR coalesce(time_to_accept_days < 0, false) AS bad FROM (SELECT DISTINCT * FROM fact_offer))
UNION ALL
SELECT 'fact_hire_hris' AS table_name, (SELECT count(*) FROM fact_hire_hris) AS row_count,
  (SELECT count(*) FROM fact_hire_hris) - count(*) AS repeated_rows,
  count(*) FILTER (WHERE bad) AS quarantined_rows, count(*) FILTER (WHERE NOT bad) AS clean_rows
FROM (SELECT coalesce(hire_id IS NULL OR trim(hire_id, ' ') = '', false)
    OR coalesce(count(*) OVER (PARTITION BY hire_id) > 1, false)
    OR coalesce(application_id IS NOT NULL AND application_id NOT IN (SELECT application_id FROM fact_application WHERE application_id IS NOT NULL), false)
    OR coalesce(termination_date < start_date, false)
    OR coalesce(early_attrition_90d_flag AND termination_date IS NULL, false) AS bad FROM (SELECT DISTINCT * FROM fact_hire_hris))
UNION ALL
SELECT 'fact_stage_event' AS table_name, (SELECT count(*) FROM fact_stage_event) AS row_count,
  (SELECT count(*) FROM fact_stage_event) - count(*) AS repeated_rows,
  count(*) FILTER (WHERE bad) AS quarantined_rows, count(*) FILTER (WHERE NOT bad) AS clean_rows
FROM (SELECT coalesce(stage_event_id IS NULL OR trim(stage_event_id, ' ') = '', false)
    OR coalesce(count(*) OVER (PARTITION BY stage_event_id) > 1, false)
    OR coalesce(stage_event_id > min(stage_event_id) OVER (PARTITION BY application_id, event_ts, from_stage, to_stage, event_type, actor_type, recruiter_id), false)
    OR coalesce(application_id IS NOT NULL AND application_id NOT IN (SELECT application_id FROM fact_application WHERE application_id IS NOT NULL), false)
    OR coalesce(recruiter_id IS NOT NULL AND recruiter_id NOT IN (SELECT recruiter_id FROM dim_recruiter WHERE recruiter_id IS NOT NULL), false) AS bad FROM (SELECT DISTINCT * FROM fact_stage_event))
UNION ALL
SELECT 'fact_job_board_daily' AS table_name, (SELECT count(*) FROM fact_job_board_daily) AS row_count,
  (SELECT count(*) FROM fact_job_board_daily) - count(*) AS repeated_rows,
  count(*) FILTER (WHERE bad) AS quarantined_rows, count(*) FILTER (WHERE NOT bad) AS clean_rows
FROM (SELECT coalesce(activity_date IS NULL OR source_id IS NULL OR campaign_id IS NULL, false)
    OR coalesce(count(*) OVER (PARTITION BY activity_date, source_id, campaign_id) > 1, false)
    OR coalesce(source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM dim_source WHERE source_id IS NOT NULL), false)
    OR coalesce(campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM dim_campaign WHERE campaign_id IS NOT NULL), false) AS bad FROM (SELECT DISTINCT * FROM fact_job_board_daily))
UNION ALL
SELECT 'fact_outreach_event' AS table_name, (SELECT count(*) FROM fact_outreach_event) AS row_count,
  (SELECT count(*) FROM fact_outreach_event) - count(*) AS repeated_rows,
  count(*) FILTER (WHERE bad) AS quarantined_rows, count(*) FILTER (WHERE NOT bad) AS clean_rows
FROM (SELECT coalesce(outreach_id IS NULL OR trim(outreach_id, ' ') = '', false)
    OR coalesce(count(*) OVER (PARTITION BY outreach_id) > 1, false)
    OR coalesce(candidate_id IS NOT NULL AND candidate_id NOT IN (SELECT candidate_id FROM fact_candidate WHERE candidate_id IS NOT NULL), false)
    OR coalesce(recruiter_id IS NOT NULL AND recruiter_id NOT IN (SELECT recruiter_id FROM dim_recruiter WHERE recruiter_id IS NOT NULL), false)
    OR coalesce(req_id IS NOT NULL AND req_id NOT IN (SELECT req_id FROM fact_requisition WHERE req_id IS NOT NULL), false)
    OR coalesce(campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM dim_campaign WHERE campaign_id IS NOT NULL), false) AS bad FROM (SELECT DISTINCT * FROM fact_outreach_event))
