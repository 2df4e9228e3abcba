-- Stores without a location key and whether the location row exists.
WITH ranked AS (
  SELECT store_name, store_location AS store_address, store_city, store_state, store_country,
         ROW_NUMBER() OVER (
           PARTITION BY store_name, store_location
           ORDER BY store_phone ASC NULLS FIRST, store_email ASC NULLS FIRST,
                    store_city ASC NULLS FIRST, store_state ASC NULLS FIRST,
                    store_country ASC NULLS FIRST) AS rn
  FROM mock_data_raw WHERE store_name IS NOT NULL
)
SELECT store_name, store_address, store_city, store_state, store_country,
       store_city IS NOT NULL AS location_row_exists
FROM ranked
WHERE rn = 1 AND (store_city IS NULL OR store_state IS NULL OR store_country IS NULL)
