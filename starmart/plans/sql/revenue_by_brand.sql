-- Revenue, units, sales and products per brand of the warehouse built from the raw rows.
WITH clean AS (
  SELECT *,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_date_clean,
    TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(product_price, '^\s+|\s+$', '', 'g') END AS DECIMAL(18,6)) AS product_price_clean,
    TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(product_weight, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(product_weight, '^\s+|\s+$', '', 'g') END AS DECIMAL(18,6)) AS product_weight_clean,
    TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(product_rating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(product_rating, '^\s+|\s+$', '', 'g') END AS DECIMAL(18,6)) AS product_rating_clean,
    TRY_CAST(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g') END, '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g') END, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) AS sale_quantity_clean,
    TRY_CAST(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(product_reviews, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(product_reviews, '^\s+|\s+$', '', 'g') END, '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(product_reviews, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(product_reviews, '^\s+|\s+$', '', 'g') END, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) AS product_reviews_clean,
    TRY_CAST(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(customer_age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(customer_age, '^\s+|\s+$', '', 'g') END, '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(customer_age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(customer_age, '^\s+|\s+$', '', 'g') END, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) AS customer_age_clean,
    CASE WHEN regexp_full_match(product_release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(product_release_date, '%m/%d/%Y') AS DATE) END AS product_release_date_clean,
    CASE WHEN regexp_full_match(product_expiry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(product_expiry_date, '%m/%d/%Y') AS DATE) END AS product_expiry_date_clean
  FROM mock_data_raw
), customers AS (
  SELECT DISTINCT customer_first_name, customer_last_name, customer_age_clean, customer_email,
         customer_country, customer_postal_code, customer_pet_type, customer_pet_name,
         customer_pet_breed
  FROM clean
), ranked AS (
  SELECT product_name, product_price_clean, product_color, product_size, product_brand,
         ROW_NUMBER() OVER (
           PARTITION BY product_name, product_price_clean, product_color, product_size
           ORDER BY product_weight_clean ASC NULLS FIRST, product_material ASC NULLS FIRST,
                    product_description ASC NULLS FIRST, product_rating_clean ASC NULLS FIRST,
                    product_reviews_clean ASC NULLS FIRST, product_release_date_clean ASC NULLS FIRST,
                    product_expiry_date_clean ASC NULLS FIRST, pet_category ASC NULLS FIRST,
                    product_brand ASC NULLS FIRST, product_category ASC NULLS FIRST) AS rn
  FROM clean WHERE product_name IS NOT NULL
), products AS (
  SELECT * EXCLUDE (rn), ROW_NUMBER() OVER () AS pid FROM ranked WHERE rn = 1
), fact AS (
  SELECT TRY_CAST(round(CAST(r.sale_quantity_clean AS DECIMAL(10,0)) * r.product_price_clean, 2) AS DECIMAL(10,2)) AS total_price,
         r.sale_quantity_clean AS quantity, p.pid, p.product_brand
  FROM clean r
  JOIN customers c
    ON r.customer_first_name IS NOT DISTINCT FROM c.customer_first_name
   AND r.customer_last_name IS NOT DISTINCT FROM c.customer_last_name
   AND r.customer_email IS NOT DISTINCT FROM c.customer_email
   AND r.customer_age_clean IS NOT DISTINCT FROM c.customer_age_clean
  JOIN products p
    ON r.product_name = p.product_name
   AND r.product_price_clean IS NOT DISTINCT FROM p.product_price_clean
   AND r.product_color IS NOT DISTINCT FROM p.product_color
   AND r.product_size IS NOT DISTINCT FROM p.product_size
)
SELECT product_brand AS brand_name, CAST(SUM(total_price) AS DECIMAL(20,2)) AS total_revenue,
       CAST(SUM(quantity) AS BIGINT) AS total_sold, CAST(COUNT(*) AS BIGINT) AS sales,
       CAST(COUNT(DISTINCT pid) AS BIGINT) AS products
FROM fact GROUP BY product_brand
