-- Net revenue, invoices and lines by ISO weekday and hour.
SELECT isodow(invoice_date)::INTEGER AS weekday, hour(invoice_date)::INTEGER AS hour,
       SUM(quantity * unit_price)::DECIMAL(33,3) AS revenue,
       COUNT(DISTINCT invoice_no)::BIGINT AS invoices, COUNT(*)::BIGINT AS lines
FROM invoice_lines WHERE invoice_date IS NOT NULL GROUP BY 1, 2
