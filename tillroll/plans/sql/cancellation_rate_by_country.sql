-- Invoices, cancelled invoices, cancelled amount and cancel rate (4 places, exact) per country and month.
WITH per AS (
  SELECT country, date_trunc('month', invoice_date) AS invoice_month,
         COUNT(DISTINCT invoice_no)::BIGINT AS invoices,
         COUNT(DISTINCT CASE WHEN starts_with(invoice_no, 'C') THEN invoice_no END)::BIGINT AS cancelled_invoices,
         COALESCE(SUM(CASE WHEN starts_with(invoice_no, 'C') THEN quantity * unit_price END), 0)::DECIMAL(33,3) AS cancelled_amount
  FROM invoice_lines WHERE invoice_date IS NOT NULL
  GROUP BY country, date_trunc('month', invoice_date)
)
SELECT country, invoice_month, invoices, cancelled_invoices, cancelled_amount,
       ((cancelled_invoices::HUGEINT * 20000 + invoices) // (2 * invoices))::DECIMAL(10,0) * 0.0001 AS cancel_rate
FROM per
