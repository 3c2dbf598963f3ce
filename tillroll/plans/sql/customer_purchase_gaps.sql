-- Calendar months since the previous active month, per known customer and active month.
WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS invoice_month
  FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
), gaps AS (
  SELECT customer_id, invoice_month,
         LAG(invoice_month) OVER (PARTITION BY customer_id ORDER BY invoice_month) AS prev
  FROM active
)
SELECT customer_id, invoice_month,
       ((year(invoice_month) - year(prev)) * 12 + month(invoice_month) - month(prev))::INTEGER AS months_since_previous,
       ((year(invoice_month) - year(prev)) * 12 + month(invoice_month) - month(prev) - 1)::INTEGER AS skipped_months
FROM gaps
