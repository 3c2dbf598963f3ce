-- Stock codes at the ten highest distinct net revenue totals, ties kept.
WITH per AS (
  SELECT stock_code, MAX(description) AS description, SUM(quantity)::BIGINT AS total_qty,
         SUM(quantity * unit_price)::DECIMAL(33,3) AS total_revenue
  FROM invoice_lines GROUP BY stock_code
), ranked AS (
  SELECT *, DENSE_RANK() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS revenue_rank FROM per
)
SELECT stock_code, description, total_qty, total_revenue, revenue_rank::INTEGER AS revenue_rank FROM ranked WHERE revenue_rank <= 10
