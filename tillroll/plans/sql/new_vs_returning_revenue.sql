-- Monthly revenue from first-month customers, returning customers and guests.
WITH dated AS (
  SELECT *, date_trunc('month', invoice_date) AS m FROM invoice_lines WHERE invoice_date IS NOT NULL
), firsts AS (
  SELECT customer_id, MIN(m) AS first_m FROM dated WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT d.m AS invoice_month,
       COALESCE(SUM(CASE WHEN d.customer_id IS NOT NULL AND d.m = f.first_m THEN d.quantity * d.unit_price END), 0)::DECIMAL(33,3) AS new_revenue,
       COALESCE(SUM(CASE WHEN d.customer_id IS NOT NULL AND d.m > f.first_m THEN d.quantity * d.unit_price END), 0)::DECIMAL(33,3) AS returning_revenue,
       COALESCE(SUM(CASE WHEN d.customer_id IS NULL THEN d.quantity * d.unit_price END), 0)::DECIMAL(33,3) AS guest_revenue,
       COUNT(DISTINCT CASE WHEN d.customer_id IS NOT NULL AND d.m = f.first_m THEN d.customer_id END)::BIGINT AS new_customers
FROM dated d LEFT JOIN firsts f ON d.customer_id = f.customer_id
GROUP BY d.m
