-- Business-wide revenue, units, active customers and guest lines per Monday-started week.
SELECT CAST(invoice_date AS DATE) - (isodow(invoice_date) - 1)::INTEGER AS week_start,
       SUM(quantity * unit_price)::DECIMAL(33,3) AS revenue, SUM(quantity)::BIGINT AS units,
       COUNT(DISTINCT customer_id)::BIGINT AS active_customers,
       COUNT(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS guest_lines
FROM invoice_lines WHERE invoice_date IS NOT NULL GROUP BY 1
