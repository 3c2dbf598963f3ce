-- Known customers' net spend per country, dense-ranked within the country (NULL total first).
WITH totals AS (
  SELECT country, customer_id, SUM(quantity * unit_price)::DECIMAL(33,3) AS total_spend
  FROM invoice_lines
  WHERE customer_id IS NOT NULL
  GROUP BY country, customer_id
)
SELECT country, customer_id, total_spend,
       DENSE_RANK() OVER (PARTITION BY country ORDER BY total_spend DESC NULLS FIRST)::INTEGER AS customer_rank
FROM totals
