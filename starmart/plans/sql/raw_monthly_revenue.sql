-- Monthly revenue of the fact built from the raw table, customer fan-out included.
WITH clean AS (
  SELECT *,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_date_clean,
    TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(product_price, '^\s+|\s+$', '', 'g') END AS DECIMAL(18,6)) AS product_price_clean,
    TRY_CAST(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g') END, '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g') END, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) AS sale_quantity_clean,
    TRY_CAST(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(customer_age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(customer_age, '^\s+|\s+$', '', 'g') END, '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(customer_age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(customer_age, '^\s+|\s+$', '', 'g') END, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) AS customer_age_clean
  FROM mock_data_raw
), customers AS (
  SELECT DISTINCT customer_first_name, customer_last_name, customer_age_clean, customer_email,
         customer_country, customer_postal_code, customer_pet_type, customer_pet_name,
         customer_pet_breed
  FROM clean
), fact AS (
  SELECT r.sale_date_clean AS sale_date, r.sale_quantity_clean AS quantity,
         TRY_CAST(round(CAST(r.sale_quantity_clean AS DECIMAL(10,0)) * r.product_price_clean, 2) AS DECIMAL(10,2)) AS total_price,
         r.product_name, r.product_price_clean, r.product_color, r.product_size
  FROM clean r JOIN customers c
    ON r.customer_first_name IS NOT DISTINCT FROM c.customer_first_name
   AND r.customer_last_name IS NOT DISTINCT FROM c.customer_last_name
   AND r.customer_email IS NOT DISTINCT FROM c.customer_email
   AND r.customer_age_clean IS NOT DISTINCT FROM c.customer_age_clean
), g AS (
  SELECT year(sale_date) AS year, month(sale_date) AS month, SUM(total_price) AS s,
         COUNT(total_price) AS n, SUM(quantity) AS units
  FROM fact WHERE sale_date IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(s AS DECIMAL(20,2)) AS total_revenue, CASE WHEN n > 0 THEN CAST(CAST(SIGN(s) * ((ABS(CAST(s * 100 AS HUGEINT)) * 20000 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) END AS avg_order_size,
       CAST(units AS BIGINT) AS total_items_sold
FROM g
