-- Known customers with no purchase in the 90 days before 2011-12-10.
WITH last AS (
  SELECT customer_id, MAX(invoice_date) AS last_purchase
  FROM invoice_lines
  WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND CAST(invoice_date AS DATE) <= DATE '2011-12-10'
  GROUP BY customer_id
)
SELECT customer_id, last_purchase, (DATE '2011-12-10' - CAST(last_purchase AS DATE))::INTEGER AS days_since_last,
       (DATE '2011-12-10' - CAST(last_purchase AS DATE)) > 90 AS churned
FROM last
