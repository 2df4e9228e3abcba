-- Customer lookups matching several customer rows and the extra fact rows they cause.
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
), v AS (
  SELECT customer_first_name, customer_last_name, customer_email, customer_age_clean,
         COUNT(*) AS variants
  FROM customers GROUP BY ALL HAVING COUNT(*) >= 2
), r AS (
  SELECT customer_first_name, customer_last_name, customer_email, customer_age_clean,
         COUNT(*) AS raw_rows
  FROM clean GROUP BY ALL
)
SELECT v.customer_first_name AS first_name, v.customer_last_name AS last_name,
       v.customer_email AS email, v.customer_age_clean AS age,
       CAST(v.variants AS BIGINT) AS variants, CAST(r.raw_rows AS BIGINT) AS raw_rows,
       CAST(r.raw_rows * (v.variants - 1) AS BIGINT) AS extra_fact_rows
FROM v JOIN r
  ON v.customer_first_name IS NOT DISTINCT FROM r.customer_first_name
 AND v.customer_last_name IS NOT DISTINCT FROM r.customer_last_name
 AND v.customer_email IS NOT DISTINCT FROM r.customer_email
 AND v.customer_age_clean IS NOT DISTINCT FROM r.customer_age_clean
