WITH sales AS (
    SELECT customer_id, date_trunc('month', sale_date)::DATE AS month, total_price
    FROM wh_fact_sales
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
), cohorts AS (
    SELECT customer_id, min(month) AS cohort_month FROM sales GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS customers, sum(total_price)::DECIMAL(20, 2) AS revenue
FROM sales JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
