-- Every change of a stock code's price between consecutive sale times, with the exact percent change.
WITH at_time AS (
  SELECT stock_code, invoice_date, MIN(unit_price) AS new_price
  FROM invoice_lines WHERE invoice_date IS NOT NULL AND unit_price IS NOT NULL AND quantity > 0
  GROUP BY 1, 2
), stepped AS (
  SELECT *, LAG(new_price) OVER (PARTITION BY stock_code ORDER BY invoice_date) AS old_price FROM at_time
), scaled AS (
  SELECT *, ((new_price - old_price) * 100000)::HUGEINT AS p, NULLIF((old_price * 1000)::HUGEINT, 0) AS q
  FROM stepped WHERE old_price IS NOT NULL AND old_price <> new_price
)
SELECT stock_code, invoice_date AS changed_at, old_price, new_price,
       ((sign(p) * sign(q) * ((abs(p) * 200 + abs(q)) // (2 * abs(q))))::DECIMAL(18,0) * 0.01)::DECIMAL(20,2) AS pct_change
FROM scaled
