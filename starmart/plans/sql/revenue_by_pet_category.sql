-- Revenue, units and sales per pet category of the sold products.
SELECT COALESCE(p.pet_category, 'Unknown') AS pet_category,
       CAST(SUM(f.total_price) AS DECIMAL(20,2)) AS total_revenue,
       CAST(SUM(f.quantity) AS BIGINT) AS total_sold,
       CAST(COUNT(*) AS BIGINT) AS sales
FROM wh_fact_sales f JOIN wh_dim_product p ON f.product_id = p.product_id
GROUP BY p.pet_category
