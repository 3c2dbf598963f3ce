-- Per country, descriptions at the three highest distinct net quantities, ties kept.
WITH totals AS (
  SELECT country, description, SUM(quantity)::BIGINT AS total_qty
  FROM invoice_lines WHERE description IS NOT NULL
  GROUP BY country, description
), ranked AS (
  SELECT *, DENSE_RANK() OVER (PARTITION BY country ORDER BY total_qty DESC NULLS FIRST) AS product_rank
  FROM totals
)
SELECT country, description, total_qty, product_rank::INTEGER AS product_rank FROM ranked WHERE product_rank <= 3
