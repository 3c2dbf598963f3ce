-- Monthly spend, next active month's spend (0 if none) and the trend flag.
WITH monthly AS (
  SELECT customer_id, date_trunc('month', invoice_date) AS invoice_month,
         SUM(quantity * unit_price)::DECIMAL(33,3) AS cm
  FROM invoice_lines WHERE customer_id IS NOT NULL
  GROUP BY customer_id, date_trunc('month', invoice_date)
), led AS (
  SELECT *, COALESCE(LEAD(cm) OVER (PARTITION BY customer_id ORDER BY invoice_month ASC NULLS LAST), 0)::DECIMAL(33,3) AS nm
  FROM monthly
)
SELECT customer_id, invoice_month, cm AS cm_total_spend, nm AS nm_total_spend,
       CASE WHEN nm > cm THEN 'Increase' WHEN nm = cm THEN 'Same' WHEN nm < cm THEN 'Decrease' END AS trend_flag
FROM led
