-- Surrogate keys when codes seen up to 2024-03-18 keep theirs and later
-- codes are numbered above the maximum, in code order with NULL last.
WITH first_sites AS (SELECT DISTINCT site_id AS code FROM staged WHERE silver_ts <= TIMESTAMP '2024-03-18 00:00:00'),
all_sites AS (SELECT DISTINCT site_id AS code FROM staged),
first_materials AS (SELECT DISTINCT material_code AS code FROM staged WHERE silver_ts <= TIMESTAMP '2024-03-18 00:00:00'),
all_materials AS (SELECT DISTINCT material_code AS code FROM staged),
site_old AS (SELECT code, row_number() OVER (ORDER BY code NULLS LAST) AS sk FROM first_sites),
site_new AS (
    SELECT code, (SELECT coalesce(max(sk), 0) FROM site_old) + row_number() OVER (ORDER BY code NULLS LAST) AS sk
    FROM all_sites a WHERE NOT EXISTS (SELECT 1 FROM first_sites f WHERE f.code IS NOT DISTINCT FROM a.code)
),
material_old AS (SELECT code, row_number() OVER (ORDER BY code NULLS LAST) AS sk FROM first_materials),
material_new AS (
    SELECT code, (SELECT coalesce(max(sk), 0) FROM material_old) + row_number() OVER (ORDER BY code NULLS LAST) AS sk
    FROM all_materials a WHERE NOT EXISTS (SELECT 1 FROM first_materials f WHERE f.code IS NOT DISTINCT FROM a.code)
)
SELECT 'site' AS dimension, code, CAST(sk AS BIGINT) AS sk FROM site_old
UNION ALL SELECT 'site', code, CAST(sk AS BIGINT) FROM site_new
UNION ALL SELECT 'material', code, CAST(sk AS BIGINT) FROM material_old
UNION ALL SELECT 'material', code, CAST(sk AS BIGINT) FROM material_new
