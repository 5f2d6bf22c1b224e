WITH {decoded_records}
SELECT topic_partition, msg_offset, pos::INTEGER AS pos, video_id, title, hashtag
FROM (
    SELECT topic_partition, msg_offset, video_id, title, unnest(hashtags) AS hashtag,
           unnest(range(len(hashtags))) AS pos
    FROM records
)
