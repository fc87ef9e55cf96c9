-- Overall earliest and latest activity date.
SELECT min(d) AS min_date, max(d) AS max_date FROM (
  SELECT open_date AS d FROM fact_requisition UNION ALL SELECT close_date FROM fact_requisition
  UNION ALL SELECT offer_date FROM fact_offer UNION ALL SELECT CAST(event_ts AS DATE) FROM fact_stage_event) x
