-- One summary row per invoice number.
SELECT invoice_no, MIN(invoice_date) AS invoice_date, MAX(customer_id) AS customer_id, MAX(country) AS country,
       COUNT(*)::BIGINT AS line_count, COUNT(DISTINCT stock_code)::BIGINT AS distinct_codes,
       SUM(quantity)::BIGINT AS total_qty, SUM(quantity * unit_price)::DECIMAL(33,3) AS total_amount,
       starts_with(invoice_no, 'C') AS is_cancellation
FROM invoice_lines GROUP BY invoice_no
