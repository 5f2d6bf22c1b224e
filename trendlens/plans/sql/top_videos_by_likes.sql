WITH {decoded_records}
SELECT topic_partition, batch_id, rank, msg_offset, title, category, likes, views, comments
FROM (
    SELECT *, (row_number() OVER (PARTITION BY topic_partition, batch_id
                                  ORDER BY likes DESC NULLS LAST, msg_offset))::INTEGER AS rank
    FROM batch_records
)
WHERE rank <= 10
