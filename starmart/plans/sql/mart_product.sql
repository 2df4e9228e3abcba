-- Revenue and units per product of the published warehouse.
SELECT p.product_id,
       COALESCE(p.product_name, 'Unknown') AS product_name,
       COALESCE(p.pet_category, 'Unknown') AS pet_category,
       p.product_rating, p.product_reviews,
       CAST(SUM(f.total_price) AS DECIMAL(20,2)) AS total_revenue,
       CAST(SUM(f.quantity) AS BIGINT) AS total_sold
FROM wh_fact_sales f JOIN wh_dim_product p ON f.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.pet_category, p.product_rating, p.product_reviews
