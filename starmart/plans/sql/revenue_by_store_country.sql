-- Store revenue, average check, units and sales per store country.
WITH st AS (
  SELECT s.store_id, l.store_country
  FROM wh_dim_store s LEFT JOIN wh_dim_location l ON s.location_id = l.location_id
), g AS (
  SELECT st.store_country, SUM(f.total_price) AS s, COUNT(f.total_price) AS n,
         SUM(f.quantity) AS units, COUNT(*) AS sales
  FROM wh_fact_sales f JOIN st ON f.store_id = st.store_id
  GROUP BY st.store_country
)
SELECT COALESCE(store_country, 'Unknown') AS store_country,
       CAST(s AS DECIMAL(20,2)) AS total_revenue, CASE WHEN n > 0 THEN CAST(CAST(SIGN(s) * ((ABS(CAST(s * 100 AS HUGEINT)) * 20000 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) END AS avg_check,
       CAST(units AS BIGINT) AS total_items_sold, CAST(sales AS BIGINT) AS sales
FROM g
