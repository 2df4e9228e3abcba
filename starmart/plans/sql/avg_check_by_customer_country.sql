-- Average sale total per customer country, from the fact rows.
WITH g AS (
  SELECT c.country, SUM(f.total_price) AS s, COUNT(f.total_price) AS n, COUNT(*) AS sales
  FROM wh_fact_sales f JOIN wh_dim_customer c ON f.customer_id = c.customer_id
  GROUP BY c.country
)
SELECT COALESCE(country, 'Unknown') AS country, CASE WHEN n > 0 THEN CAST(CAST(SIGN(s) * ((ABS(CAST(s * 100 AS HUGEINT)) * 20000 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) END AS avg_check,
       CAST(sales AS BIGINT) AS sales, CAST(n AS BIGINT) AS priced_sales
FROM g
