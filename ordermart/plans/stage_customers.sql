-- Staged model stg_customers: raw columns renamed, one row per raw row.
WITH stg_customers AS (
    SELECT c_custkey AS customer_id, c_name AS customer_name, c_address AS customer_address, c_nationkey AS nation_id,
           c_phone AS phone, c_acctbal AS account_balance, c_mktsegment AS market_segment, c_comment AS customer_comment
    FROM customer_accounts
)
SELECT * FROM stg_customers
