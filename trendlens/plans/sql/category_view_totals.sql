WITH {decoded_records}
SELECT (row_number() OVER (ORDER BY coalesce(sum(views), 0) DESC, category ASC NULLS LAST))::INTEGER AS rank,
       category, coalesce(sum(views), 0)::BIGINT AS total_views, count(*)::BIGINT AS records
FROM records
GROUP BY category
