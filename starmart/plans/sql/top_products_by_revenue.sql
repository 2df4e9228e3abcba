-- The ten products with the highest revenue.
WITH m AS (
SELECT p.product_id,
       COALESCE(p.product_name, 'Unknown') AS product_name,
       COALESCE(p.pet_category, 'Unknown') AS pet_category,
       p.product_rating, p.product_reviews,
       CAST(SUM(f.total_price) AS DECIMAL(20,2)) AS total_revenue,
       CAST(SUM(f.quantity) AS BIGINT) AS total_sold
FROM wh_fact_sales f JOIN wh_dim_product p ON f.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.pet_category, p.product_rating, p.product_reviews
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST, pet_category ASC NULLS FIRST, product_rating ASC NULLS FIRST, product_reviews ASC NULLS FIRST) AS INTEGER) AS rank, product_id, product_name, pet_category, product_rating, product_reviews, total_revenue, total_sold
FROM m
ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST, pet_category ASC NULLS FIRST, product_rating ASC NULLS FIRST, product_reviews ASC NULLS FIRST
LIMIT 10
