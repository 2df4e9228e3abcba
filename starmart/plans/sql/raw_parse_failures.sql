-- Present raw text of the typed columns that does not parse, per column and value.
WITH f AS (
  SELECT 'sale_date' AS column_name, sale_date AS raw_value, CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS v FROM mock_data_raw
  UNION ALL SELECT 'product_release_date', product_release_date, CASE WHEN regexp_full_match(product_release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(product_release_date, '%m/%d/%Y') AS DATE) END FROM mock_data_raw
  UNION ALL SELECT 'product_expiry_date', product_expiry_date, CASE WHEN regexp_full_match(product_expiry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(product_expiry_date, '%m/%d/%Y') AS DATE) END FROM mock_data_raw
  UNION ALL SELECT 'product_price', product_price, CAST(TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(product_price, '^\s+|\s+$', '', 'g') END AS DECIMAL(18,6)) AS VARCHAR) FROM mock_data_raw
  UNION ALL SELECT 'product_weight', product_weight, CAST(TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(product_weight, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(product_weight, '^\s+|\s+$', '', 'g') END AS DECIMAL(18,6)) AS VARCHAR) FROM mock_data_raw
  UNION ALL SELECT 'product_rating', product_rating, CAST(TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(product_rating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(product_rating, '^\s+|\s+$', '', 'g') END AS DECIMAL(18,6)) AS VARCHAR) FROM mock_data_raw
  UNION ALL SELECT 'sale_quantity', sale_quantity, CAST(TRY_CAST(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g') END, '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g') END, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) AS VARCHAR) FROM mock_data_raw
  UNION ALL SELECT 'product_reviews', product_reviews, CAST(TRY_CAST(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(product_reviews, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(product_reviews, '^\s+|\s+$', '', 'g') END, '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(product_reviews, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(product_reviews, '^\s+|\s+$', '', 'g') END, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) AS VARCHAR) FROM mock_data_raw
  UNION ALL SELECT 'customer_age', customer_age, CAST(TRY_CAST(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(customer_age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(customer_age, '^\s+|\s+$', '', 'g') END, '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(customer_age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(customer_age, '^\s+|\s+$', '', 'g') END, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) AS VARCHAR) FROM mock_data_raw
)
SELECT column_name, raw_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM f WHERE raw_value IS NOT NULL AND v IS NULL
GROUP BY column_name, raw_value
