WITH {distinct_responses}
SELECT f.seq, f.category_id,
       CASE WHEN c.category_id IS NOT NULL THEN c.category ELSE 'Unknown' END AS category
FROM flat f
LEFT JOIN (SELECT * FROM categories WHERE region = 'US') c ON c.category_id = f.category_id
WHERE f.has_snippet
