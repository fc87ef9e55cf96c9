-- Monthly outreach events and distinct candidates per recruiter and campaign.
SELECT CAST(date_trunc('month', outreach_ts) AS DATE) AS month_start_date, nullif(trim(recruiter_id, ' '), '') AS recruiter_id,
       nullif(trim(campaign_id, ' '), '') AS campaign_id, count(*) AS outreach_events,
       count(DISTINCT nullif(trim(candidate_id, ' '), '')) AS distinct_candidates
FROM fact_outreach_event GROUP BY 1, 2, 3
