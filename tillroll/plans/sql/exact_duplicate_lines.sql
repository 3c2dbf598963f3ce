-- Groups of rows equal in the eight business columns, with their copies and line ids.
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       COUNT(*)::BIGINT AS copies, list_sort(list_distinct(list(line_id))) AS line_ids,
       COUNT(DISTINCT line_id)::BIGINT AS distinct_line_ids
FROM invoice_lines
GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
HAVING COUNT(*) >= 2
