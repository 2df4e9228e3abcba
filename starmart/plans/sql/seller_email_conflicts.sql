-- Seller emails whose raw rows disagree on the other seller attributes.
WITH t AS (
  SELECT seller_email, seller_first_name, seller_last_name, seller_country, seller_postal_code,
         COUNT(*) AS n
  FROM mock_data_raw GROUP BY ALL
)
SELECT seller_email AS email, CAST(COUNT(*) AS BIGINT) AS variants, CAST(SUM(n) AS BIGINT) AS rows
FROM t GROUP BY seller_email HAVING COUNT(*) >= 2
