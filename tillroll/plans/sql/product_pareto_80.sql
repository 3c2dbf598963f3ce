-- Stock codes bringing the first 80% of positive net revenue, largest first, with the exact cumulative share.
WITH per AS (
  SELECT stock_code, SUM(quantity * unit_price)::DECIMAL(33,3) AS revenue FROM invoice_lines GROUP BY stock_code
), ordered AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY revenue DESC, stock_code ASC)::BIGINT AS position,
         SUM(revenue) OVER (ORDER BY revenue DESC, stock_code ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         SUM(revenue) OVER () AS total
  FROM per WHERE revenue > 0
), scaled AS (
  SELECT *, (cum * 1000)::HUGEINT AS p, (total * 1000)::HUGEINT AS q FROM ordered WHERE (cum - revenue) * 10 < total * 8
)
SELECT stock_code, revenue, position,
       (((p * 2000000 + q) // (2 * q))::DECIMAL(18,0) * 0.000001)::DECIMAL(20,6) AS cumulative_share
FROM scaled
