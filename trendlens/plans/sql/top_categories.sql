WITH {decoded_records}
SELECT topic_partition, batch_id,
       (row_number() OVER (PARTITION BY topic_partition, batch_id
                           ORDER BY coalesce(sum(views), 0) DESC, category ASC NULLS LAST))::INTEGER AS rank,
       category, coalesce(sum(views), 0)::BIGINT AS total_views
FROM batch_records
GROUP BY topic_partition, batch_id, category
