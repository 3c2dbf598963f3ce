-- One profile row per known customer.
SELECT customer_id,
       MIN(invoice_date) AS first_purchase, MAX(invoice_date) AS last_purchase,
       COUNT(DISTINCT invoice_no)::BIGINT AS invoice_count,
       COUNT(DISTINCT CASE WHEN starts_with(invoice_no, 'C') THEN invoice_no END)::BIGINT AS cancelled_invoice_count,
       COUNT(*)::BIGINT AS line_count,
       SUM(quantity * unit_price)::DECIMAL(33,3) AS total_spend,
       COUNT(DISTINCT date_trunc('month', invoice_date))::BIGINT AS active_months,
       COUNT(DISTINCT country)::BIGINT AS country_count
FROM invoice_lines WHERE customer_id IS NOT NULL
GROUP BY customer_id
