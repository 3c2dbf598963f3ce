-- Stock codes holding at least 1% of all positive units sold (counted exactly).
WITH per AS (
  SELECT stock_code, SUM(quantity)::BIGINT AS est_units FROM invoice_lines WHERE quantity > 0 GROUP BY stock_code
), t AS (SELECT SUM(est_units) AS total FROM per)
SELECT stock_code, est_units, est_units / total AS est_share FROM per, t WHERE est_units * 100 >= total
