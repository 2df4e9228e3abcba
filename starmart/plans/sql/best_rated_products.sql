-- The ten highest-rated products, more units first among equal ratings.
WITH m AS (
SELECT p.product_id,
       COALESCE(p.product_name, 'Unknown') AS product_name,
       p.product_rating, p.product_reviews,
       CAST(SUM(f.quantity) AS BIGINT) AS total_sold,
       CAST(SUM(f.total_price) AS DECIMAL(20,2)) AS total_revenue
FROM wh_fact_sales f JOIN wh_dim_product p ON f.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.product_rating, p.product_reviews
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY product_rating DESC NULLS LAST, total_sold DESC NULLS LAST, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST, product_rating ASC NULLS FIRST, product_reviews ASC NULLS FIRST) AS INTEGER) AS rank, product_id, product_name, product_rating, product_reviews, total_sold, total_revenue
FROM m
ORDER BY product_rating DESC NULLS LAST, total_sold DESC NULLS LAST, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST, product_rating ASC NULLS FIRST, product_reviews ASC NULLS FIRST
LIMIT 10
