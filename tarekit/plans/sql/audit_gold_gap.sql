-- Share of silver readings missing from the fact against the 5% limit.
WITH c AS (SELECT (SELECT count(*) FROM silver) AS s, (SELECT count(*) FROM fact_rows) AS f)
SELECT 'gold_gap' AS "check", coalesce((s - f) / nullif(s, 0), 0.0) AS value, CAST(0.05 AS DOUBLE) AS threshold,
       coalesce((s - f) / nullif(s, 0), 0.0) <= 0.05 AS passed
FROM c
