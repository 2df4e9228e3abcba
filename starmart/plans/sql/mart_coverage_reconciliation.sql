-- Per mart: fact rows and revenue, rows entering the mart, its revenue and the revenue it loses.
WITH totals AS (
  SELECT COUNT(*) AS fact_rows, SUM(total_price) AS fact_revenue FROM wh_fact_sales
), st AS (
  SELECT s.store_id FROM wh_dim_store s LEFT JOIN wh_dim_location l ON s.location_id = l.location_id
), joined AS (
  SELECT 'mart_product' AS mart_name, COUNT(*) AS joined_rows, SUM(f.total_price) AS mart_revenue
  FROM wh_fact_sales f JOIN wh_dim_product p ON f.product_id = p.product_id
  UNION ALL
  SELECT 'mart_customer', COUNT(*), SUM(f.total_price)
  FROM wh_fact_sales f JOIN wh_dim_customer c ON f.customer_id = c.customer_id
  UNION ALL
  SELECT 'mart_date', COUNT(*), SUM(f.total_price)
  FROM wh_fact_sales f JOIN wh_dim_date d ON f.sale_date = d.date
  UNION ALL
  SELECT 'mart_store', COUNT(*), SUM(f.total_price)
  FROM wh_fact_sales f JOIN st ON f.store_id = st.store_id
  UNION ALL
  SELECT 'mart_supplier', COUNT(*), SUM(f.total_price)
  FROM wh_fact_sales f JOIN wh_dim_supplier su ON f.supplier_id = su.supplier_id
  JOIN wh_dim_product p ON f.product_id = p.product_id
  UNION ALL
  SELECT 'mart_quality', COUNT(*), SUM(f.total_price)
  FROM wh_fact_sales f JOIN wh_dim_product p ON f.product_id = p.product_id
), lost AS (
  SELECT 'mart_product' AS mart_name,
         SUM(total_price) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM wh_dim_product)) AS lost_revenue
  FROM wh_fact_sales
  UNION ALL
  SELECT 'mart_customer',
         SUM(total_price) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM wh_dim_customer))
  FROM wh_fact_sales
  UNION ALL
  SELECT 'mart_date',
         SUM(total_price) FILTER (WHERE sale_date IS NULL OR sale_date NOT IN (SELECT date FROM wh_dim_date))
  FROM wh_fact_sales
  UNION ALL
  SELECT 'mart_store',
         SUM(total_price) FILTER (WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM wh_dim_store))
  FROM wh_fact_sales
  UNION ALL
  SELECT 'mart_supplier',
         SUM(total_price) FILTER (WHERE supplier_id IS NULL OR product_id IS NULL
                                  OR supplier_id NOT IN (SELECT supplier_id FROM wh_dim_supplier)
                                  OR product_id NOT IN (SELECT product_id FROM wh_dim_product))
  FROM wh_fact_sales
  UNION ALL
  SELECT 'mart_quality',
         SUM(total_price) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM wh_dim_product))
  FROM wh_fact_sales
)
SELECT j.mart_name, CAST(t.fact_rows AS BIGINT) AS fact_rows,
       CAST(t.fact_revenue AS DECIMAL(20,2)) AS fact_revenue,
       CAST(j.joined_rows AS BIGINT) AS joined_rows,
       CAST(j.mart_revenue AS DECIMAL(20,2)) AS mart_revenue,
       CAST(l.lost_revenue AS DECIMAL(20,2)) AS lost_revenue
FROM joined j JOIN lost l ON j.mart_name = l.mart_name, totals t
