-- Events and distinct applications per month and event type.
SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month_start_date, event_type, CAST(count(*) AS BIGINT) AS event_count,
       CAST(count(DISTINCT application_id) AS BIGINT) AS distinct_applications
FROM fact_stage_event GROUP BY 1, 2
