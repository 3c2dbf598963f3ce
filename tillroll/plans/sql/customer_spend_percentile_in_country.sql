-- Each customer's share of the country's other customers with a strictly smaller total.
WITH totals AS (
  SELECT country, customer_id, SUM(quantity * unit_price)::DECIMAL(33,3) AS total_spend
  FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY country, customer_id
), ranked AS (
  SELECT *, RANK() OVER (PARTITION BY country ORDER BY total_spend) - 1 AS below, COUNT(*) OVER (PARTITION BY country) AS n
  FROM totals WHERE total_spend IS NOT NULL
)
SELECT country, customer_id, total_spend,
       CASE WHEN n = 1 THEN 0.0 ELSE below / (n - 1) END::DOUBLE AS percentile
FROM ranked
