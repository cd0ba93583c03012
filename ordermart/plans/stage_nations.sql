-- Staged model stg_nations: raw columns renamed, one row per raw row.
WITH stg_nations AS (
    SELECT n_nationkey AS nation_id, n_name AS nation_name, n_regionkey AS region_id, n_comment AS nation_comment
    FROM geo_nations
)
SELECT * FROM stg_nations
