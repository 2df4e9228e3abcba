-- Revenue, average price of products sold and units per supplier.
WITH g AS (
  SELECT su.supplier_id, su.name, su.country,
         SUM(f.total_price) AS s, SUM(p.product_price) AS ps, COUNT(p.product_price) AS pn,
         SUM(f.quantity) AS units
  FROM wh_fact_sales f
  JOIN wh_dim_supplier su ON f.supplier_id = su.supplier_id
  JOIN wh_dim_product p ON f.product_id = p.product_id
  GROUP BY su.supplier_id, su.name, su.country
)
SELECT supplier_id, COALESCE(name, 'Unknown') AS name, COALESCE(country, 'Unknown') AS country,
       CAST(s AS DECIMAL(20,2)) AS total_revenue,
       CASE WHEN pn > 0 THEN CAST(CAST(SIGN(ps) * ((ABS(CAST(ps * 100 AS HUGEINT)) * 20000 + pn) // (2 * pn)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) END AS avg_product_price,
       CAST(units AS BIGINT) AS total_items_sold
FROM g
