-- Profile of the outreach extract in one row.
SELECT count(*) AS row_count, min(outreach_ts) AS first_outreach_ts, max(outreach_ts) AS last_outreach_ts,
       count(*) FILTER (WHERE outreach_id IS NULL) AS null_pk, count(*) FILTER (WHERE trim(outreach_id, ' ') = '') AS blank_pk,
       count(outreach_id) - count(DISTINCT outreach_id) AS duplicate_pk,
       (SELECT count(*) FROM fact_outreach_event e WHERE candidate_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_candidate p WHERE p.candidate_id = e.candidate_id)) AS orphan_candidates,
       (SELECT count(*) FROM fact_outreach_event e WHERE recruiter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_recruiter p WHERE p.recruiter_id = e.recruiter_id)) AS orphan_recruiters,
       (SELECT count(*) FROM fact_outreach_event e WHERE req_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_requisition p WHERE p.req_id = e.req_id)) AS orphan_requisitions,
       (SELECT count(*) FROM fact_outreach_event e WHERE campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_campaign p WHERE p.campaign_id = e.campaign_id)) AS orphan_campaigns,
       (SELECT count(*) FROM fact_outreach_event e WHERE trim(recruiter_id, ' ') <> ''
          AND NOT EXISTS (SELECT 1 FROM dim_recruiter p WHERE trim(p.recruiter_id, ' ') = trim(e.recruiter_id, ' '))) AS unconformed_recruiter_rows
FROM fact_outreach_event
