-- Staged model stg_suppliers: raw columns renamed, one row per raw row.
WITH stg_suppliers AS (
    SELECT s_suppkey AS supplier_id, s_name AS supplier_name, s_address AS supplier_address, s_nationkey AS nation_id,
           s_phone AS phone, s_acctbal AS account_balance, s_comment AS supplier_comment
    FROM supply_firms
)
SELECT * FROM stg_suppliers
