-- Primary-key values of the warehouse that are NULL or repeated.
SELECT table_name, key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM (
  SELECT 'wh_fact_sales' AS table_name, CAST(sale_id AS BIGINT) AS key_value FROM wh_fact_sales
  UNION ALL SELECT 'wh_dim_customer', CAST(customer_id AS BIGINT) FROM wh_dim_customer
  UNION ALL SELECT 'wh_dim_product', CAST(product_id AS BIGINT) FROM wh_dim_product
  UNION ALL SELECT 'wh_dim_store', CAST(store_id AS BIGINT) FROM wh_dim_store
  UNION ALL SELECT 'wh_dim_location', CAST(location_id AS BIGINT) FROM wh_dim_location
  UNION ALL SELECT 'wh_dim_supplier', CAST(supplier_id AS BIGINT) FROM wh_dim_supplier
) k
GROUP BY table_name, key_value
HAVING key_value IS NULL OR COUNT(*) > 1
