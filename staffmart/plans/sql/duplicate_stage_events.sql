-- The fifty largest groups of stage events with identical business content.
SELECT application_id, event_ts, from_stage, to_stage, event_type, actor_type, recruiter_id, CAST(count(*) AS BIGINT) AS dup_count
FROM fact_stage_event
GROUP BY application_id, event_ts, from_stage, to_stage, event_type, actor_type, recruiter_id
HAVING count(*) > 1
ORDER BY dup_count DESC, application_id ASC NULLS FIRST, event_ts ASC NULLS FIRST, from_stage ASC NULLS FIRST,
         to_stage ASC NULLS FIRST, event_type ASC NULLS FIRST, actor_type ASC NULLS FIRST, recruiter_id ASC NULLS FIRST
LIMIT 50
