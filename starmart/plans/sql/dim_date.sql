-- Distinct parsed sale dates with month and year.
WITH clean AS (
  SELECT *,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_date_clean,
    TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(product_price, '^\s+|\s+$', '', 'g') END AS DECIMAL(18,6)) AS product_price_clean,
    TRY_CAST(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g') END, '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g') END, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) AS sale_quantity_clean,
    TRY_CAST(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(customer_age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(customer_age, '^\s+|\s+$', '', 'g') END, '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(CASE WHEN regexp_full_match(regexp_replace(customer_age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN regexp_replace(customer_age, '^\s+|\s+$', '', 'g') END, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) AS customer_age_clean
  FROM mock_data_raw
)
SELECT DISTINCT sale_date_clean AS date, CAST(month(sale_date_clean) AS INTEGER) AS month,
       CAST(year(sale_date_clean) AS INTEGER) AS year
FROM clean WHERE sale_date_clean IS NOT NULL
