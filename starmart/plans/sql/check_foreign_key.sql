-- Non-NULL foreign-key values of the warehouse without a parent row.
WITH c AS (
  SELECT 'wh_fact_sales' AS child_table, 'customer_id' AS child_column, customer_id AS fk_value,
         customer_id IN (SELECT customer_id FROM wh_dim_customer) AS ok FROM wh_fact_sales
  UNION ALL SELECT 'wh_fact_sales', 'product_id', product_id,
         product_id IN (SELECT product_id FROM wh_dim_product) FROM wh_fact_sales
  UNION ALL SELECT 'wh_fact_sales', 'store_id', store_id,
         store_id IN (SELECT store_id FROM wh_dim_store) FROM wh_fact_sales
  UNION ALL SELECT 'wh_fact_sales', 'supplier_id', supplier_id,
         supplier_id IN (SELECT supplier_id FROM wh_dim_supplier) FROM wh_fact_sales
  UNION ALL SELECT 'wh_dim_store', 'location_id', location_id,
         location_id IN (SELECT location_id FROM wh_dim_location) FROM wh_dim_store
)
SELECT child_table, child_column, CAST(fk_value AS BIGINT) AS fk_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM c WHERE fk_value IS NOT NULL AND NOT ok
GROUP BY child_table, child_column, fk_value
