WITH {decoded_records}
SELECT (row_number() OVER (ORDER BY likes DESC NULLS LAST, topic_partition, msg_offset))::INTEGER AS rank,
       topic_partition, msg_offset, video_id, title, category, likes, views, comments
FROM records
ORDER BY rank
LIMIT 10
