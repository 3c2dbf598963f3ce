-- Descriptions used by two or more stock codes, with the sorted codes and total units.
SELECT description, COUNT(DISTINCT stock_code)::BIGINT AS code_count,
       list_sort(list_distinct(list(stock_code))) AS stock_codes, SUM(quantity)::BIGINT AS total_qty
FROM invoice_lines WHERE description IS NOT NULL
GROUP BY description HAVING COUNT(DISTINCT stock_code) >= 2
