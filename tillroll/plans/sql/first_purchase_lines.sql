-- Lines of each known customer's first calendar day (undated lines only when no line is dated).
WITH ranked AS (
  SELECT customer_id, invoice_date, description, quantity,
         RANK() OVER (PARTITION BY customer_id ORDER BY date_trunc('day', invoice_date) ASC NULLS LAST) AS r
  FROM invoice_lines WHERE customer_id IS NOT NULL
)
SELECT customer_id, invoice_date, description, quantity FROM ranked WHERE r = 1
