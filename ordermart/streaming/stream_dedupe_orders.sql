-- Every distinct order load once.
SELECT DISTINCT * FROM order_headers
