-- Stock code pairs in at least 50 regular baskets, with support, confidence and lift.
WITH items AS (
  SELECT DISTINCT invoice_no, stock_code FROM invoice_lines WHERE NOT starts_with(invoice_no, 'C') AND quantity > 0
), counts AS (
  SELECT stock_code, COUNT(*) AS n FROM items GROUP BY stock_code
), total AS (
  SELECT COUNT(DISTINCT invoice_no) AS all_baskets FROM items
), pairs AS (
  SELECT a.stock_code AS code_a, b.stock_code AS code_b, COUNT(*) AS pair_invoices
  FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
  GROUP BY 1, 2 HAVING COUNT(*) >= 50
)
SELECT p.code_a, p.code_b, p.pair_invoices::BIGINT AS pair_invoices, ca.n::BIGINT AS invoices_a, cb.n::BIGINT AS invoices_b,
       p.pair_invoices / t.all_baskets AS support,
       p.pair_invoices / ca.n AS confidence_ab,
       (p.pair_invoices / t.all_baskets) / ((ca.n / t.all_baskets) * (cb.n / t.all_baskets)) AS lift
FROM pairs p JOIN counts ca ON p.code_a = ca.stock_code JOIN counts cb ON p.code_b = cb.stock_code, total t
