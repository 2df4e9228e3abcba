-- The raw rows unchanged, with the nine typed columns added.
SELECT *,
  CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_date_clean,
  CASE WHEN regexp_full_match(product_release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(product_release_date, '%m/%d/%Y') AS DATE) END AS product_release_date_clean,
  CASE WHEN regexp_full_match(product_expiry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(product_expiry_date, '%m/%d/%Y') AS DATE) END AS product_expiry_date_clean,
  TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(product_price, '^\s+|\s+$', '', 'g') END AS DECIMAL(18,6)) AS product_price_clean,
  TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(product_weight, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(product_weight, '^\s+|\s+$', '', 'g') END AS DECIMAL(18,6)) AS product_weight_clean,
  TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(product_rating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(product_rating, '^\s+|\s+$', '', 'g') END AS DECIMAL(18,6)) AS product_rating_clean,
  TRY_CAST(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g') END, '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g') END, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) AS sale_quantity_clean,
  TRY_CAST(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(product_reviews, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(product_reviews, '^\s+|\s+$', '', 'g') END, '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(product_reviews, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(product_reviews, '^\s+|\s+$', '', 'g') END, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) AS product_reviews_clean,
  TRY_CAST(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(customer_age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(customer_age, '^\s+|\s+$', '', 'g') END, '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(customer_age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(customer_age, '^\s+|\s+$', '', 'g') END, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) AS customer_age_clean
FROM mock_data_raw
