-- Material dimension: dense keys in code order, NULL last, with category.
SELECT * FROM dim_material_rows
