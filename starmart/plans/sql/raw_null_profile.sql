-- NULL, empty, blank and distinct values per raw column.
SELECT column_name, CAST(rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls, CAST(empties AS BIGINT) AS empties, CAST(blanks AS BIGINT) AS blanks, CAST(distinct_values AS BIGINT) AS distinct_values FROM (
  SELECT 'id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE id IS NULL) AS nulls, COUNT(*) FILTER (WHERE id = '') AS empties, COUNT(*) FILTER (WHERE id <> '' AND regexp_matches(id, '^\s+$')) AS blanks, COUNT(DISTINCT id) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'customer_first_name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_first_name IS NULL) AS nulls, COUNT(*) FILTER (WHERE customer_first_name = '') AS empties, COUNT(*) FILTER (WHERE customer_first_name <> '' AND regexp_matches(customer_first_name, '^\s+$')) AS blanks, COUNT(DISTINCT customer_first_name) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'customer_last_name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_last_name IS NULL) AS nulls, COUNT(*) FILTER (WHERE customer_last_name = '') AS empties, COUNT(*) FILTER (WHERE customer_last_name <> '' AND regexp_matches(customer_last_name, '^\s+$')) AS blanks, COUNT(DISTINCT customer_last_name) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'customer_age' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_age IS NULL) AS nulls, COUNT(*) FILTER (WHERE customer_age = '') AS empties, COUNT(*) FILTER (WHERE customer_age <> '' AND regexp_matches(customer_age, '^\s+$')) AS blanks, COUNT(DISTINCT customer_age) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'customer_email' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_email IS NULL) AS nulls, COUNT(*) FILTER (WHERE customer_email = '') AS empties, COUNT(*) FILTER (WHERE customer_email <> '' AND regexp_matches(customer_email, '^\s+$')) AS blanks, COUNT(DISTINCT customer_email) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'customer_country' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_country IS NULL) AS nulls, COUNT(*) FILTER (WHERE customer_country = '') AS empties, COUNT(*) FILTER (WHERE customer_country <> '' AND regexp_matches(customer_country, '^\s+$')) AS blanks, COUNT(DISTINCT customer_country) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'customer_postal_code' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_postal_code IS NULL) AS nulls, COUNT(*) FILTER (WHERE customer_postal_code = '') AS empties, COUNT(*) FILTER (WHERE customer_postal_code <> '' AND regexp_matches(customer_postal_code, '^\s+$')) AS blanks, COUNT(DISTINCT customer_postal_code) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'customer_pet_type' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_pet_type IS NULL) AS nulls, COUNT(*) FILTER (WHERE customer_pet_type = '') AS empties, COUNT(*) FILTER (WHERE customer_pet_type <> '' AND regexp_matches(customer_pet_type, '^\s+$')) AS blanks, COUNT(DISTINCT customer_pet_type) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'customer_pet_name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_pet_name IS NULL) AS nulls, COUNT(*) FILTER (WHERE customer_pet_name = '') AS empties, COUNT(*) FILTER (WHERE customer_pet_name <> '' AND regexp_matches(customer_pet_name, '^\s+$')) AS blanks, COUNT(DISTINCT customer_pet_name) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'customer_pet_breed' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_pet_breed IS NULL) AS nulls, COUNT(*) FILTER (WHERE customer_pet_breed = '') AS empties, COUNT(*) FILTER (WHERE customer_pet_breed <> '' AND regexp_matches(customer_pet_breed, '^\s+$')) AS blanks, COUNT(DISTINCT customer_pet_breed) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'seller_first_name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE seller_first_name IS NULL) AS nulls, COUNT(*) FILTER (WHERE seller_first_name = '') AS empties, COUNT(*) FILTER (WHERE seller_first_name <> '' AND regexp_matches(seller_first_name, '^\s+$')) AS blanks, COUNT(DISTINCT seller_first_name) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'seller_last_name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE seller_last_name IS NULL) AS nulls, COUNT(*) FILTER (WHERE seller_last_name = '') AS empties, COUNT(*) FILTER (WHERE seller_last_name <> '' AND regexp_matches(seller_last_name, '^\s+$')) AS blanks, COUNT(DISTINCT seller_last_name) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'seller_email' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE seller_email IS NULL) AS nulls, COUNT(*) FILTER (WHERE seller_email = '') AS empties, COUNT(*) FILTER (WHERE seller_email <> '' AND regexp_matches(seller_email, '^\s+$')) AS blanks, COUNT(DISTINCT seller_email) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'seller_country' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE seller_country IS NULL) AS nulls, COUNT(*) FILTER (WHERE seller_country = '') AS empties, COUNT(*) FILTER (WHERE seller_country <> '' AND regexp_matches(seller_country, '^\s+$')) AS blanks, COUNT(DISTINCT seller_country) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'seller_postal_code' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE seller_postal_code IS NULL) AS nulls, COUNT(*) FILTER (WHERE seller_postal_code = '') AS empties, COUNT(*) FILTER (WHERE seller_postal_code <> '' AND regexp_matches(seller_postal_code, '^\s+$')) AS blanks, COUNT(DISTINCT seller_postal_code) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'product_name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE product_name IS NULL) AS nulls, COUNT(*) FILTER (WHERE product_name = '') AS empties, COUNT(*) FILTER (WHERE product_name <> '' AND regexp_matches(product_name, '^\s+$')) AS blanks, COUNT(DISTINCT product_name) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'product_category' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE product_category IS NULL) AS nulls, COUNT(*) FILTER (WHERE product_category = '') AS empties, COUNT(*) FILTER (WHERE product_category <> '' AND regexp_matches(product_category, '^\s+$')) AS blanks, COUNT(DISTINCT product_category) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'product_price' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE product_price IS NULL) AS nulls, COUNT(*) FILTER (WHERE product_price = '') AS empties, COUNT(*) FILTER (WHERE product_price <> '' AND regexp_matches(product_price, '^\s+$')) AS blanks, COUNT(DISTINCT product_price) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'product_quantity' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE product_quantity IS NULL) AS nulls, COUNT(*) FILTER (WHERE product_quantity = '') AS empties, COUNT(*) FILTER (WHERE product_quantity <> '' AND regexp_matches(product_quantity, '^\s+$')) AS blanks, COUNT(DISTINCT product_quantity) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'sale_date' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE sale_date IS NULL) AS nulls, COUNT(*) FILTER (WHERE sale_date = '') AS empties, COUNT(*) FILTER (WHERE sale_date <> '' AND regexp_matches(sale_date, '^\s+$')) AS blanks, COUNT(DISTINCT sale_date) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'sale_customer_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE sale_customer_id IS NULL) AS nulls, COUNT(*) FILTER (WHERE sale_customer_id = '') AS empties, COUNT(*) FILTER (WHERE sale_customer_id <> '' AND regexp_matches(sale_customer_id, '^\s+$')) AS blanks, COUNT(DISTINCT sale_customer_id) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'sale_seller_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE sale_seller_id IS NULL) AS nulls, COUNT(*) FILTER (WHERE sale_seller_id = '') AS empties, COUNT(*) FILTER (WHERE sale_seller_id <> '' AND regexp_matches(sale_seller_id, '^\s+$')) AS blanks, COUNT(DISTINCT sale_seller_id) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'sale_product_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE sale_product_id IS NULL) AS nulls, COUNT(*) FILTER (WHERE sale_product_id = '') AS empties, COUNT(*) FILTER (WHERE sale_product_id <> '' AND regexp_matches(sale_product_id, '^\s+$')) AS blanks, COUNT(DISTINCT sale_product_id) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'sale_quantity' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE sale_quantity IS NULL) AS nulls, COUNT(*) FILTER (WHERE sale_quantity = '') AS empties, COUNT(*) FILTER (WHERE sale_quantity <> '' AND regexp_matches(sale_quantity, '^\s+$')) AS blanks, COUNT(DISTINCT sale_quantity) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'sale_total_price' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE sale_total_price IS NULL) AS nulls, COUNT(*) FILTER (WHERE sale_total_price = '') AS empties, COUNT(*) FILTER (WHERE sale_total_price <> '' AND regexp_matches(sale_total_price, '^\s+$')) AS blanks, COUNT(DISTINCT sale_total_price) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'store_name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE store_name IS NULL) AS nulls, COUNT(*) FILTER (WHERE store_name = '') AS empties, COUNT(*) FILTER (WHERE store_name <> '' AND regexp_matches(store_name, '^\s+$')) AS blanks, COUNT(DISTINCT store_name) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'store_location' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE store_location IS NULL) AS nulls, COUNT(*) FILTER (WHERE store_location = '') AS empties, COUNT(*) FILTER (WHERE store_location <> '' AND regexp_matches(store_location, '^\s+$')) AS blanks, COUNT(DISTINCT store_location) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'store_city' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE store_city IS NULL) AS nulls, COUNT(*) FILTER (WHERE store_city = '') AS empties, COUNT(*) FILTER (WHERE store_city <> '' AND regexp_matches(store_city, '^\s+$')) AS blanks, COUNT(DISTINCT store_city) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'store_state' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE store_state IS NULL) AS nulls, COUNT(*) FILTER (WHERE store_state = '') AS empties, COUNT(*) FILTER (WHERE store_state <> '' AND regexp_matches(store_state, '^\s+$')) AS blanks, COUNT(DISTINCT store_state) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'store_country' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE store_country IS NULL) AS nulls, COUNT(*) FILTER (WHERE store_country = '') AS empties, COUNT(*) FILTER (WHERE store_country <> '' AND regexp_matches(store_country, '^\s+$')) AS blanks, COUNT(DISTINCT store_country) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'store_phone' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE store_phone IS NULL) AS nulls, COUNT(*) FILTER (WHERE store_phone = '') AS empties, COUNT(*) FILTER (WHERE store_phone <> '' AND regexp_matches(store_phone, '^\s+$')) AS blanks, COUNT(DISTINCT store_phone) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'store_email' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE store_email IS NULL) AS nulls, COUNT(*) FILTER (WHERE store_email = '') AS empties, COUNT(*) FILTER (WHERE store_email <> '' AND regexp_matches(store_email, '^\s+$')) AS blanks, COUNT(DISTINCT store_email) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'pet_category' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE pet_category IS NULL) AS nulls, COUNT(*) FILTER (WHERE pet_category = '') AS empties, COUNT(*) FILTER (WHERE pet_category <> '' AND regexp_matches(pet_category, '^\s+$')) AS blanks, COUNT(DISTINCT pet_category) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'product_weight' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE product_weight IS NULL) AS nulls, COUNT(*) FILTER (WHERE product_weight = '') AS empties, COUNT(*) FILTER (WHERE product_weight <> '' AND regexp_matches(product_weight, '^\s+$')) AS blanks, COUNT(DISTINCT product_weight) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'product_color' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE product_color IS NULL) AS nulls, COUNT(*) FILTER (WHERE product_color = '') AS empties, COUNT(*) FILTER (WHERE product_color <> '' AND regexp_matches(product_color, '^\s+$')) AS blanks, COUNT(DISTINCT product_color) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'product_size' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE product_size IS NULL) AS nulls, COUNT(*) FILTER (WHERE product_size = '') AS empties, COUNT(*) FILTER (WHERE product_size <> '' AND regexp_matches(product_size, '^\s+$')) AS blanks, COUNT(DISTINCT product_size) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'product_brand' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE product_brand IS NULL) AS nulls, COUNT(*) FILTER (WHERE product_brand = '') AS empties, COUNT(*) FILTER (WHERE product_brand <> '' AND regexp_matches(product_brand, '^\s+$')) AS blanks, COUNT(DISTINCT product_brand) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'product_material' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE product_material IS NULL) AS nulls, COUNT(*) FILTER (WHERE product_material = '') AS empties, COUNT(*) FILTER (WHERE product_material <> '' AND regexp_matches(product_material, '^\s+$')) AS blanks, COUNT(DISTINCT product_material) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'product_description' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE product_description IS NULL) AS nulls, COUNT(*) FILTER (WHERE product_description = '') AS empties, COUNT(*) FILTER (WHERE product_description <> '' AND regexp_matches(product_description, '^\s+$')) AS blanks, COUNT(DISTINCT product_description) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'product_rating' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE product_rating IS NULL) AS nulls, COUNT(*) FILTER (WHERE product_rating = '') AS empties, COUNT(*) FILTER (WHERE product_rating <> '' AND regexp_matches(product_rating, '^\s+$')) AS blanks, COUNT(DISTINCT product_rating) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'product_reviews' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE product_reviews IS NULL) AS nulls, COUNT(*) FILTER (WHERE product_reviews = '') AS empties, COUNT(*) FILTER (WHERE product_reviews <> '' AND regexp_matches(product_reviews, '^\s+$')) AS blanks, COUNT(DISTINCT product_reviews) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'product_release_date' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE product_release_date IS NULL) AS nulls, COUNT(*) FILTER (WHERE product_release_date = '') AS empties, COUNT(*) FILTER (WHERE product_release_date <> '' AND regexp_matches(product_release_date, '^\s+$')) AS blanks, COUNT(DISTINCT product_release_date) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'product_expiry_date' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE product_expiry_date IS NULL) AS nulls, COUNT(*) FILTER (WHERE product_expiry_date = '') AS empties, COUNT(*) FILTER (WHERE product_expiry_date <> '' AND regexp_matches(product_expiry_date, '^\s+$')) AS blanks, COUNT(DISTINCT product_expiry_date) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'supplier_name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE supplier_name IS NULL) AS nulls, COUNT(*) FILTER (WHERE supplier_name = '') AS empties, COUNT(*) FILTER (WHERE supplier_name <> '' AND regexp_matches(supplier_name, '^\s+$')) AS blanks, COUNT(DISTINCT supplier_name) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'supplier_contact' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE supplier_contact IS NULL) AS nulls, COUNT(*) FILTER (WHERE supplier_contact = '') AS empties, COUNT(*) FILTER (WHERE supplier_contact <> '' AND regexp_matches(supplier_contact, '^\s+$')) AS blanks, COUNT(DISTINCT supplier_contact) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'supplier_email' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE supplier_email IS NULL) AS nulls, COUNT(*) FILTER (WHERE supplier_email = '') AS empties, COUNT(*) FILTER (WHERE supplier_email <> '' AND regexp_matches(supplier_email, '^\s+$')) AS blanks, COUNT(DISTINCT supplier_email) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'supplier_phone' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE supplier_phone IS NULL) AS nulls, COUNT(*) FILTER (WHERE supplier_phone = '') AS empties, COUNT(*) FILTER (WHERE supplier_phone <> '' AND regexp_matches(supplier_phone, '^\s+$')) AS blanks, COUNT(DISTINCT supplier_phone) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'supplier_address' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE supplier_address IS NULL) AS nulls, COUNT(*) FILTER (WHERE supplier_address = '') AS empties, COUNT(*) FILTER (WHERE supplier_address <> '' AND regexp_matches(supplier_address, '^\s+$')) AS blanks, COUNT(DISTINCT supplier_address) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'supplier_city' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE supplier_city IS NULL) AS nulls, COUNT(*) FILTER (WHERE supplier_city = '') AS empties, COUNT(*) FILTER (WHERE supplier_city <> '' AND regexp_matches(supplier_city, '^\s+$')) AS blanks, COUNT(DISTINCT supplier_city) AS distinct_values FROM mock_data_raw
  UNION ALL
  SELECT 'supplier_country' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE supplier_country IS NULL) AS nulls, COUNT(*) FILTER (WHERE supplier_country = '') AS empties, COUNT(*) FILTER (WHERE supplier_country <> '' AND regexp_matches(supplier_country, '^\s+$')) AS blanks, COUNT(DISTINCT supplier_country) AS distinct_values FROM mock_data_raw
) p
