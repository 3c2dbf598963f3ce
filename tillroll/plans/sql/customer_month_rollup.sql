-- Net spend, units, lines and distinct invoices per known customer and calendar month.
SELECT customer_id, date_trunc('month', invoice_date) AS invoice_month,
       SUM(quantity * unit_price)::DECIMAL(33,3) AS total_spend,
       SUM(quantity)::BIGINT AS total_qty,
       COUNT(*)::BIGINT AS line_count,
       COUNT(DISTINCT invoice_no)::BIGINT AS invoice_count
FROM invoice_lines WHERE customer_id IS NOT NULL
GROUP BY customer_id, date_trunc('month', invoice_date)
