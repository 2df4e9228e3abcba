-- Warehouse text longer than its declared width, per column.
SELECT table_name, column_name, CAST(width AS INTEGER) AS width, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'wh_dim_customer' AS table_name, 'first_name' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(first_name) > 50) AS violations FROM wh_dim_customer
  UNION ALL
  SELECT 'wh_dim_customer' AS table_name, 'last_name' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(last_name) > 50) AS violations FROM wh_dim_customer
  UNION ALL
  SELECT 'wh_dim_customer' AS table_name, 'email' AS column_name, 100 AS width, COUNT(*) FILTER (WHERE length(email) > 100) AS violations FROM wh_dim_customer
  UNION ALL
  SELECT 'wh_dim_customer' AS table_name, 'country' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(country) > 50) AS violations FROM wh_dim_customer
  UNION ALL
  SELECT 'wh_dim_customer' AS table_name, 'postal_code' AS column_name, 20 AS width, COUNT(*) FILTER (WHERE length(postal_code) > 20) AS violations FROM wh_dim_customer
  UNION ALL
  SELECT 'wh_dim_customer' AS table_name, 'pet_type' AS column_name, 20 AS width, COUNT(*) FILTER (WHERE length(pet_type) > 20) AS violations FROM wh_dim_customer
  UNION ALL
  SELECT 'wh_dim_customer' AS table_name, 'pet_name' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(pet_name) > 50) AS violations FROM wh_dim_customer
  UNION ALL
  SELECT 'wh_dim_customer' AS table_name, 'pet_breed' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(pet_breed) > 50) AS violations FROM wh_dim_customer
  UNION ALL
  SELECT 'wh_dim_product' AS table_name, 'product_name' AS column_name, 100 AS width, COUNT(*) FILTER (WHERE length(product_name) > 100) AS violations FROM wh_dim_product
  UNION ALL
  SELECT 'wh_dim_product' AS table_name, 'product_color' AS column_name, 30 AS width, COUNT(*) FILTER (WHERE length(product_color) > 30) AS violations FROM wh_dim_product
  UNION ALL
  SELECT 'wh_dim_product' AS table_name, 'product_size' AS column_name, 20 AS width, COUNT(*) FILTER (WHERE length(product_size) > 20) AS violations FROM wh_dim_product
  UNION ALL
  SELECT 'wh_dim_product' AS table_name, 'product_material' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(product_material) > 50) AS violations FROM wh_dim_product
  UNION ALL
  SELECT 'wh_dim_product' AS table_name, 'pet_category' AS column_name, 30 AS width, COUNT(*) FILTER (WHERE length(pet_category) > 30) AS violations FROM wh_dim_product
  UNION ALL
  SELECT 'wh_dim_store' AS table_name, 'store_name' AS column_name, 100 AS width, COUNT(*) FILTER (WHERE length(store_name) > 100) AS violations FROM wh_dim_store
  UNION ALL
  SELECT 'wh_dim_store' AS table_name, 'store_address' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(store_address) > 255) AS violations FROM wh_dim_store
  UNION ALL
  SELECT 'wh_dim_store' AS table_name, 'store_phone' AS column_name, 20 AS width, COUNT(*) FILTER (WHERE length(store_phone) > 20) AS violations FROM wh_dim_store
  UNION ALL
  SELECT 'wh_dim_store' AS table_name, 'store_email' AS column_name, 100 AS width, COUNT(*) FILTER (WHERE length(store_email) > 100) AS violations FROM wh_dim_store
  UNION ALL
  SELECT 'wh_dim_location' AS table_name, 'store_city' AS column_name, 100 AS width, COUNT(*) FILTER (WHERE length(store_city) > 100) AS violations FROM wh_dim_location
  UNION ALL
  SELECT 'wh_dim_location' AS table_name, 'store_state' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(store_state) > 50) AS violations FROM wh_dim_location
  UNION ALL
  SELECT 'wh_dim_location' AS table_name, 'store_country' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(store_country) > 50) AS violations FROM wh_dim_location
  UNION ALL
  SELECT 'wh_dim_supplier' AS table_name, 'name' AS column_name, 100 AS width, COUNT(*) FILTER (WHERE length(name) > 100) AS violations FROM wh_dim_supplier
  UNION ALL
  SELECT 'wh_dim_supplier' AS table_name, 'contact_person' AS column_name, 100 AS width, COUNT(*) FILTER (WHERE length(contact_person) > 100) AS violations FROM wh_dim_supplier
  UNION ALL
  SELECT 'wh_dim_supplier' AS table_name, 'email' AS column_name, 100 AS width, COUNT(*) FILTER (WHERE length(email) > 100) AS violations FROM wh_dim_supplier
  UNION ALL
  SELECT 'wh_dim_supplier' AS table_name, 'phone' AS column_name, 20 AS width, COUNT(*) FILTER (WHERE length(phone) > 20) AS violations FROM wh_dim_supplier
  UNION ALL
  SELECT 'wh_dim_supplier' AS table_name, 'address' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(address) > 255) AS violations FROM wh_dim_supplier
  UNION ALL
  SELECT 'wh_dim_supplier' AS table_name, 'city' AS column_name, 100 AS width, COUNT(*) FILTER (WHERE length(city) > 100) AS violations FROM wh_dim_supplier
  UNION ALL
  SELECT 'wh_dim_supplier' AS table_name, 'country' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(country) > 50) AS violations FROM wh_dim_supplier
) v
