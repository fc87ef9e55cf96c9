-- Completeness of the offer fields behind acceptance and decline KPIs.
SELECT 'fact_offer' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CASE WHEN (count(*)) > 0 THEN CAST(CAST((2 * CAST(count(*) FILTER (WHERE offer_date IS NULL) AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS percentage_null_offer_date,
       CASE WHEN (count(*)) > 0 THEN CAST(CAST((2 * CAST(count(*) FILTER (WHERE offer_status IS NULL) AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS percentage_null_offer_status,
       CASE WHEN (count(*)) > 0 THEN CAST(CAST((2 * CAST(count(*) FILTER (WHERE trim(offer_status, ' ') = '') AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS percentage_blank_offer_status,
       CASE WHEN (count(*)) > 0 THEN CAST(CAST((2 * CAST(count(*) FILTER (WHERE proposed_start_date IS NULL) AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS percentage_null_proposed_start_date,
       CAST(count(*) FILTER (WHERE offer_status = 'Declined' AND (decline_reason IS NULL OR trim(decline_reason, ' ') = '')) AS BIGINT) AS declined_missing_reason,
       CASE WHEN (count(*) FILTER (WHERE offer_status = 'Declined')) > 0 THEN CAST(CAST((2 * CAST(count(*) FILTER (WHERE offer_status = 'Declined' AND (decline_reason IS NULL OR trim(decline_reason, ' ') = '')) AS HUGEINT) * 10000 + (count(*) FILTER (WHERE offer_status = 'Declined'))) // (2 * (count(*) FILTER (WHERE offer_status = 'Declined'))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS percentage_declined_missing_reason
FROM fact_offer
