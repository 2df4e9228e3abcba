-- Revenue, average sale total, units and sales per calendar year.
WITH g AS (
  SELECT d.year, SUM(f.total_price) AS s, COUNT(f.total_price) AS n, SUM(f.quantity) AS units,
         COUNT(*) AS sales
  FROM wh_fact_sales f JOIN wh_dim_date d ON f.sale_date = d.date
  GROUP BY d.year
)
SELECT CAST(year AS INTEGER) AS year, CAST(s AS DECIMAL(20,2)) AS total_revenue,
       CASE WHEN n > 0 THEN CAST(CAST(SIGN(s) * ((ABS(CAST(s * 100 AS HUGEINT)) * 20000 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) END AS avg_order_size,
       CAST(units AS BIGINT) AS total_items_sold, CAST(sales AS BIGINT) AS sales
FROM g
