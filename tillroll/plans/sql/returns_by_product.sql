-- Units sold on regular invoices against units returned on cancellations, with the exact return rate.
WITH per AS (
  SELECT stock_code,
         COALESCE(SUM(CASE WHEN NOT starts_with(invoice_no, 'C') AND quantity > 0 THEN quantity END), 0)::BIGINT AS sold_qty,
         COALESCE(-SUM(CASE WHEN starts_with(invoice_no, 'C') AND quantity < 0 THEN quantity END), 0)::BIGINT AS returned_qty
  FROM invoice_lines WHERE quantity IS NOT NULL GROUP BY stock_code
)
SELECT stock_code, sold_qty, returned_qty,
       CASE WHEN sold_qty <> 0 THEN
         ((sign(returned_qty) * sign(sold_qty) * ((abs(returned_qty)::HUGEINT * 20000 + abs(sold_qty)) // (2 * abs(sold_qty))))::DECIMAL(18,0) * 0.0001)
       END::DECIMAL(20,4) AS return_rate
FROM per
