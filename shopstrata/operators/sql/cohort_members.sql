-- Each customer's signup month and the size of that cohort.
SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
       count(*) OVER (PARTITION BY date_trunc('month', signup_date)) AS total_signup_size
FROM dim_customers
WHERE signup_date IS NOT NULL
