-- Natural keys of the warehouse shared by several rows; rows with a NULL key column are exempt.
SELECT table_name, key_values, CAST(COUNT(*) AS BIGINT) AS rows FROM (
  SELECT 'wh_dim_location' AS table_name, [store_city, store_state, store_country] AS key_values
  FROM wh_dim_location
  WHERE store_city IS NOT NULL AND store_state IS NOT NULL AND store_country IS NOT NULL
  UNION ALL
  SELECT 'wh_dim_store', [store_name, store_address] FROM wh_dim_store
  WHERE store_name IS NOT NULL AND store_address IS NOT NULL
  UNION ALL
  SELECT 'wh_dim_product', [product_name, CAST(product_price AS VARCHAR), product_color, product_size]
  FROM wh_dim_product
  WHERE product_name IS NOT NULL AND product_price IS NOT NULL AND product_color IS NOT NULL
    AND product_size IS NOT NULL
) k
GROUP BY table_name, key_values HAVING COUNT(*) > 1
