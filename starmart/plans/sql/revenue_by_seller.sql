-- Revenue, units, sales and distinct customers per seller of the warehouse built from the raw rows.
WITH clean AS (
  SELECT *,
    TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(product_price, '^\s+|\s+$', '', 'g') END AS DECIMAL(18,6)) AS product_price_clean,
    TRY_CAST(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g') END, '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g') END, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) AS sale_quantity_clean,
    TRY_CAST(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(customer_age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(customer_age, '^\s+|\s+$', '', 'g') END, '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(customer_age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(customer_age, '^\s+|\s+$', '', 'g') END, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) AS customer_age_clean
  FROM mock_data_raw
), customers AS (
  SELECT *, ROW_NUMBER() OVER () AS cid FROM (
    SELECT DISTINCT customer_first_name, customer_last_name, customer_age_clean, customer_email,
           customer_country, customer_postal_code, customer_pet_type, customer_pet_name,
           customer_pet_breed
    FROM clean)
), sellers AS (
  SELECT seller_email, seller_first_name, seller_last_name, seller_country FROM (
    SELECT seller_email, seller_first_name, seller_last_name, seller_country,
           ROW_NUMBER() OVER (
             PARTITION BY seller_email
             ORDER BY seller_first_name ASC NULLS FIRST, seller_last_name ASC NULLS FIRST,
                      seller_country ASC NULLS FIRST, seller_postal_code ASC NULLS FIRST) AS rn
    FROM clean) WHERE rn = 1
), fact AS (
  SELECT r.seller_email, c.cid, r.sale_quantity_clean AS quantity,
         TRY_CAST(round(CAST(r.sale_quantity_clean AS DECIMAL(10,0)) * r.product_price_clean, 2) AS DECIMAL(10,2)) AS total_price
  FROM clean r JOIN customers c
    ON r.customer_first_name IS NOT DISTINCT FROM c.customer_first_name
   AND r.customer_last_name IS NOT DISTINCT FROM c.customer_last_name
   AND r.customer_email IS NOT DISTINCT FROM c.customer_email
   AND r.customer_age_clean IS NOT DISTINCT FROM c.customer_age_clean
), g AS (
  SELECT seller_email, SUM(total_price) AS s, SUM(quantity) AS units, COUNT(*) AS sales,
         COUNT(DISTINCT cid) AS customers
  FROM fact GROUP BY seller_email
)
SELECT g.seller_email AS email, s.seller_first_name AS first_name,
       s.seller_last_name AS last_name, s.seller_country AS country,
       CAST(g.s AS DECIMAL(20,2)) AS total_revenue, CAST(g.units AS BIGINT) AS total_sold,
       CAST(g.sales AS BIGINT) AS sales, CAST(g.customers AS BIGINT) AS customers
FROM g JOIN sellers s ON g.seller_email IS NOT DISTINCT FROM s.seller_email
