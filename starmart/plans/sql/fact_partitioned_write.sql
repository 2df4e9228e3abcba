-- Rows and revenue per sale year of the fact (NULL dates form one group).
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(total_price) AS DECIMAL(20,2)) AS revenue
FROM wh_fact_sales GROUP BY 1
