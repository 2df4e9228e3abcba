-- Parsed raw numbers too large for the warehouse's stored decimal types.
WITH c AS (
  SELECT TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(product_price, '^\s+|\s+$', '', 'g') END AS DECIMAL(18,6)) AS price, TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(product_weight, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(product_weight, '^\s+|\s+$', '', 'g') END AS DECIMAL(18,6)) AS weight,
         TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(product_rating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(product_rating, '^\s+|\s+$', '', 'g') END AS DECIMAL(18,6)) AS rating, TRY_CAST(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g') END, '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g') END, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) AS qty
  FROM mock_data_raw
)
SELECT column_name, declared_type, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'product_price' AS column_name, 'decimal(10,2)' AS declared_type,
         COUNT(*) FILTER (WHERE price IS NOT NULL AND TRY_CAST(price AS DECIMAL(10,2)) IS NULL) AS violations FROM c
  UNION ALL
  SELECT 'product_weight', 'decimal(10,2)',
         COUNT(*) FILTER (WHERE weight IS NOT NULL AND TRY_CAST(weight AS DECIMAL(10,2)) IS NULL) FROM c
  UNION ALL
  SELECT 'product_rating', 'decimal(3,2)',
         COUNT(*) FILTER (WHERE rating IS NOT NULL AND TRY_CAST(rating AS DECIMAL(3,2)) IS NULL) FROM c
  UNION ALL
  SELECT 'total_price', 'decimal(10,2)',
         COUNT(*) FILTER (WHERE qty IS NOT NULL AND price IS NOT NULL
                          AND TRY_CAST(round(CAST(qty AS DECIMAL(10,0)) * price, 2) AS DECIMAL(10,2)) IS NULL) FROM c
) v
