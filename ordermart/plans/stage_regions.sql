-- Staged model stg_regions: raw columns renamed, one row per raw row.
WITH stg_regions AS (
    SELECT r_regionkey AS region_id, r_name AS region_name, r_comment AS region_comment FROM geo_regions
)
SELECT * FROM stg_regions
