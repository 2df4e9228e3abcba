-- Raw text longer than the raw table's declared width, per column.
SELECT column_name, CAST(width AS INTEGER) AS width, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'id' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(id) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'customer_first_name' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(customer_first_name) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'customer_last_name' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(customer_last_name) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'customer_age' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(customer_age) > 50) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'customer_email' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(customer_email) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'customer_country' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(customer_country) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'customer_postal_code' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(customer_postal_code) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'customer_pet_type' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(customer_pet_type) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'customer_pet_name' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(customer_pet_name) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'customer_pet_breed' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(customer_pet_breed) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'seller_first_name' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(seller_first_name) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'seller_last_name' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(seller_last_name) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'seller_email' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(seller_email) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'seller_country' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(seller_country) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'seller_postal_code' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(seller_postal_code) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'product_name' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(product_name) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'product_category' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(product_category) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'product_price' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(product_price) > 50) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'product_quantity' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(product_quantity) > 50) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'sale_date' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(sale_date) > 50) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'sale_customer_id' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(sale_customer_id) > 50) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'sale_seller_id' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(sale_seller_id) > 50) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'sale_product_id' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(sale_product_id) > 50) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'sale_quantity' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(sale_quantity) > 50) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'sale_total_price' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(sale_total_price) > 50) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'store_name' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(store_name) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'store_location' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(store_location) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'store_city' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(store_city) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'store_state' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(store_state) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'store_country' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(store_country) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'store_phone' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(store_phone) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'store_email' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(store_email) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'pet_category' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(pet_category) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'product_weight' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(product_weight) > 50) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'product_color' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(product_color) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'product_size' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(product_size) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'product_brand' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(product_brand) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'product_material' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(product_material) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'product_rating' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(product_rating) > 50) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'product_reviews' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(product_reviews) > 50) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'product_release_date' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(product_release_date) > 50) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'product_expiry_date' AS column_name, 50 AS width, COUNT(*) FILTER (WHERE length(product_expiry_date) > 50) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'supplier_name' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(supplier_name) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'supplier_contact' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(supplier_contact) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'supplier_email' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(supplier_email) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'supplier_phone' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(supplier_phone) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'supplier_address' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(supplier_address) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'supplier_city' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(supplier_city) > 255) AS violations FROM mock_data_raw
  UNION ALL
  SELECT 'supplier_country' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(supplier_country) > 255) AS violations FROM mock_data_raw
) v
