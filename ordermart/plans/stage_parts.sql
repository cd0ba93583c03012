-- Staged model stg_parts: raw columns renamed, one row per raw row.
WITH stg_parts AS (
    SELECT p_partkey AS part_id, p_name AS part_name, p_mfgr AS manufacturer, p_brand AS brand, p_type AS part_type,
           p_size AS part_size, p_container AS container_type, p_retailprice AS retail_price, p_comment AS part_comment
    FROM catalog_parts
)
SELECT * FROM stg_parts
