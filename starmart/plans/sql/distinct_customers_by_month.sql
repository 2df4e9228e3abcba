-- Exact distinct customers and sales per month of sale.
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS distinct_customers,
       CAST(COUNT(*) AS BIGINT) AS sales
FROM wh_fact_sales WHERE sale_date IS NOT NULL
GROUP BY 1, 2
