-- Known customers buying under two or more countries, with the sorted country list.
SELECT customer_id, COUNT(DISTINCT country)::BIGINT AS country_count,
       list_sort(list_distinct(list(country))) AS countries,
       COUNT(*)::BIGINT AS line_count
FROM invoice_lines WHERE customer_id IS NOT NULL AND country IS NOT NULL
GROUP BY customer_id HAVING COUNT(DISTINCT country) >= 2
