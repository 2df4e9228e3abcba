-- Customers, purchases and spending per country of the customer mart.
WITH m AS (
WITH g AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.country,
         SUM(f.total_price) AS s, COUNT(f.total_price) AS n, COUNT(*) AS purchases
  FROM wh_fact_sales f JOIN wh_dim_customer c ON f.customer_id = c.customer_id
  GROUP BY c.customer_id, c.first_name, c.last_name, c.country
)
SELECT customer_id, COALESCE(first_name, 'Unknown') AS first_name,
       COALESCE(last_name, 'Unknown') AS last_name, COALESCE(country, 'Unknown') AS country,
       CAST(s AS DECIMAL(20,2)) AS total_spent,
       CASE WHEN n > 0 THEN CAST(CAST(SIGN(s) * ((ABS(CAST(s * 100 AS HUGEINT)) * 20000 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) END AS avg_check,
       CAST(purchases AS BIGINT) AS purchases_count
FROM g
)
SELECT country, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(SUM(purchases_count) AS BIGINT) AS purchases,
       CAST(SUM(total_spent) AS DECIMAL(20,2)) AS total_spent
FROM m GROUP BY country
