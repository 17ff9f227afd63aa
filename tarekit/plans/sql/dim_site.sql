-- Site dimension: dense keys in code order, NULL last, with name and region.
SELECT * FROM dim_site_rows
