-- Known customers' active months, dense-ranked by monthly spend, highest first.
WITH monthly AS (
  SELECT customer_id, date_trunc('month', invoice_date) AS invoice_month,
         SUM(quantity * unit_price)::DECIMAL(33,3) AS total_spend
  FROM invoice_lines WHERE customer_id IS NOT NULL
  GROUP BY customer_id, date_trunc('month', invoice_date)
)
SELECT customer_id, invoice_month, total_spend,
       DENSE_RANK() OVER (PARTITION BY customer_id ORDER BY total_spend DESC NULLS FIRST)::INTEGER AS monthly_rank
FROM monthly
