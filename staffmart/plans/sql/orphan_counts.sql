-- Child rows whose non-NULL key matches no parent key exactly, per relationship.
SELECT 'fact_requisition -> dim_facility (facility_id)' AS tablenames_and_foreign_key, CAST(count(*) AS BIGINT) AS orphan_count FROM fact_requisition c WHERE c.facility_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_facility p WHERE p.facility_id = c.facility_id)
UNION ALL SELECT 'fact_requisition -> dim_role (role_id)' AS tablenames_and_foreign_key, CAST(count(*) AS BIGINT) AS orphan_count FROM fact_requisition c WHERE c.role_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_role p WHERE p.role_id = c.role_id)
UNION ALL SELECT 'fact_requisition -> dim_recruiter (recruiter_id)' AS tablenames_and_foreign_key, CAST(count(*) AS BIGINT) AS orphan_count FROM fact_requisition c WHERE c.recruiter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_recruiter p WHERE p.recruiter_id = c.recruiter_id)
UNION ALL SELECT 'fact_offer -> fact_application (application_id)' AS tablenames_and_foreign_key, CAST(count(*) AS BIGINT) AS orphan_count FROM fact_offer c WHERE c.application_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_application p WHERE p.application_id = c.application_id)
UNION ALL SELECT 'fact_application -> fact_candidate (candidate_id)' AS tablenames_and_foreign_key, CAST(count(*) AS BIGINT) AS orphan_count FROM fact_application c WHERE c.candidate_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_candidate p WHERE p.candidate_id = c.candidate_id)
UNION ALL SELECT 'fact_application -> fact_requisition (req_id)' AS tablenames_and_foreign_key, CAST(count(*) AS BIGINT) AS orphan_count FROM fact_application c WHERE c.req_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_requisition p WHERE p.req_id = c.req_id)
UNION ALL SELECT 'fact_application -> dim_source (source_id)' AS tablenames_and_foreign_key, CAST(count(*) AS BIGINT) AS orphan_count FROM fact_application c WHERE c.source_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_source p WHERE p.source_id = c.source_id)
UNION ALL SELECT 'fact_application -> dim_campaign (campaign_id)' AS tablenames_and_foreign_key, CAST(count(*) AS BIGINT) AS orphan_count FROM fact_application c WHERE c.campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_campaign p WHERE p.campaign_id = c.campaign_id)
UNION ALL SELECT 'fact_hire_hris -> fact_application (application_id)' AS tablenames_and_foreign_key, CAST(count(*) AS BIGINT) AS orphan_count FROM fact_hire_hris c WHERE c.application_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_application p WHERE p.application_id = c.application_id)
UNION ALL SELECT 'fact_stage_event -> fact_application (application_id)' AS tablenames_and_foreign_key, CAST(count(*) AS BIGINT) AS orphan_count FROM fact_stage_event c WHERE c.application_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_application p WHERE p.application_id = c.application_id)
UNION ALL SELECT 'fact_stage_event -> dim_recruiter (recruiter_id)' AS tablenames_and_foreign_key, CAST(count(*) AS BIGINT) AS orphan_count FROM fact_stage_event c WHERE c.recruiter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_recruiter p WHERE p.recruiter_id = c.recruiter_id)
UNION ALL SELECT 'fact_job_board_daily -> dim_source (source_id)' AS tablenames_and_foreign_key, CAST(count(*) AS BIGINT) AS orphan_count FROM fact_job_board_daily c WHERE c.source_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_source p WHERE p.source_id = c.source_id)
UNION ALL SELECT 'fact_job_board_daily -> dim_campaign (campaign_id)' AS tablenames_and_foreign_key, CAST(count(*) AS BIGINT) AS orphan_count FROM fact_job_board_daily c WHERE c.campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_campaign p WHERE p.campaign_id = c.campaign_id)
