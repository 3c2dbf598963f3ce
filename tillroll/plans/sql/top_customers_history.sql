-- Lines of the customers at the five highest distinct total spends, with a dense invoice rank.
WITH totals AS (
  SELECT customer_id, SUM(quantity * unit_price) AS total
  FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
), leaders AS (
  SELECT customer_id, DENSE_RANK() OVER (ORDER BY total DESC NULLS FIRST) AS customer_global_rank
  FROM totals
)
SELECT l.customer_id,
       t.customer_global_rank::INTEGER AS customer_global_rank,
       l.invoice_date,
       DENSE_RANK() OVER (PARTITION BY l.customer_id
                          ORDER BY l.invoice_date DESC NULLS FIRST, l.invoice_no ASC NULLS LAST)::INTEGER AS invoice_rank,
       l.description, l.quantity, l.unit_price
FROM invoice_lines l JOIN leaders t ON l.customer_id = t.customer_id
WHERE t.customer_global_rank <= 5
