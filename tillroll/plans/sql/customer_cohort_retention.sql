-- Customers of each first-purchase month cohort active n months later.
WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS m
  FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
), cohorts AS (
  SELECT customer_id, MIN(m) AS cohort_month FROM active GROUP BY customer_id
), counts AS (
  SELECT c.cohort_month,
         ((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month))::INTEGER AS months_since,
         COUNT(*)::BIGINT AS active_customers
  FROM active a JOIN cohorts c USING (customer_id)
  GROUP BY 1, 2
), sizes AS (
  SELECT cohort_month, COUNT(*)::BIGINT AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT k.cohort_month, k.months_since, s.cohort_size, k.active_customers,
       k.active_customers / s.cohort_size AS retention_rate
FROM counts k JOIN sizes s USING (cohort_month)
