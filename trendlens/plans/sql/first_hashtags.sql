WITH {decoded_records},
tags AS (
    SELECT topic_partition, batch_id, msg_offset, unnest(hashtags) AS hashtag,
           unnest(range(len(hashtags))) AS pos
    FROM batch_records
)
SELECT topic_partition, batch_id, rank, hashtag
FROM (
    SELECT *, (row_number() OVER (PARTITION BY topic_partition, batch_id ORDER BY msg_offset, pos))::INTEGER AS rank
    FROM tags
    WHERE regexp_full_match(hashtag, '[A-Za-z0-9_]+')
)
WHERE rank <= 10
