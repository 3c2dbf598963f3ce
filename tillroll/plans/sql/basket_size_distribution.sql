-- Regular invoices and their lines per month and number of distinct products.
WITH per AS (
  SELECT invoice_no, MIN(invoice_date) AS first_date, COUNT(DISTINCT stock_code)::BIGINT AS basket_size, COUNT(*) AS n
  FROM invoice_lines WHERE NOT starts_with(invoice_no, 'C') GROUP BY invoice_no
)
SELECT date_trunc('month', first_date) AS invoice_month, basket_size,
       COUNT(*)::BIGINT AS invoices, SUM(n)::BIGINT AS lines
FROM per WHERE first_date IS NOT NULL GROUP BY 1, 2
