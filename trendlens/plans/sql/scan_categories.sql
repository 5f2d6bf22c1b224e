WITH {distinct_responses}
SELECT region, category_id, category, assignable FROM categories
