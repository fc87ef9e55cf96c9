-- Every group of stage events repeating the same business content.
SELECT application_id, event_ts, from_stage, to_stage, event_type, actor_type, recruiter_id, CAST(count(*) AS BIGINT) AS dup_count
FROM fact_stage_event
GROUP BY application_id, event_ts, from_stage, to_stage, event_type, actor_type, recruiter_id
HAVING count(*) > 1
