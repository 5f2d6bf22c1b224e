WITH {decoded_records}
SELECT topic_partition, msg_offset, pos::INTEGER AS pos, hashtag
FROM (
    SELECT topic_partition, msg_offset, unnest(hashtags) AS hashtag, unnest(range(len(hashtags))) AS pos
    FROM records
)
WHERE regexp_full_match(hashtag, '[A-Za-z0-9_]+')
