-- Customer cohorts by first order year and their activity in later years.
SELECT a.cohort_year, a.order_year, CAST(count(DISTINCT a.customer_key) AS BIGINT) AS active_customers,
       CAST(any_value(z.cohort_size) AS BIGINT) AS cohort_size, CAST(sum(a.sales) AS DECIMAL(38,4)) AS total_sales
FROM (SELECT f.customer_key, CAST(f.order_date_key // 10000 AS SMALLINT) AS order_year, f.sales,
             CAST(min(f.order_date_key) OVER (PARTITION BY f.customer_key) // 10000 AS SMALLINT) AS cohort_year
      FROM fact_order_lines f) a
JOIN (SELECT cohort_year, count(*) AS cohort_size FROM
        (SELECT customer_key, CAST(min(order_date_key) // 10000 AS SMALLINT) AS cohort_year
         FROM fact_order_lines GROUP BY customer_key) GROUP BY cohort_year) z ON z.cohort_year = a.cohort_year
GROUP BY a.cohort_year, a.order_year ORDER BY a.cohort_year, a.order_year
