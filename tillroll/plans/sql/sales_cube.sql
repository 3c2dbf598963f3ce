-- Revenue, units, invoices and customers for every subset of month, country and product.
SELECT GROUPING(invoice_month) = 1 AS all_months, GROUPING(country) = 1 AS all_countries, GROUPING(stock_code) = 1 AS all_products,
       invoice_month, country, stock_code, SUM(quantity * unit_price) AS revenue, SUM(quantity) AS units,
       COUNT(DISTINCT invoice_no) AS invoices, COUNT(DISTINCT customer_id) AS customers
FROM (SELECT *, date_trunc('month', invoice_date) AS invoice_month FROM invoice_lines)
GROUP BY CUBE (invoice_month, country, stock_code)
