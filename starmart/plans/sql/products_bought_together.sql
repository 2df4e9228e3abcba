WITH bought AS (
    SELECT DISTINCT customer_id, sale_date, product_id
    FROM wh_fact_sales
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       (SELECT count(*) FROM bought WHERE product_id = a.product_id) AS baskets_a,
       (SELECT count(*) FROM bought WHERE product_id = b.product_id) AS baskets_b
FROM bought a JOIN bought b USING (customer_id, sale_date)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id
