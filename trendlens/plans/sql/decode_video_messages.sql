WITH {decoded_records}
SELECT topic_partition, msg_offset, ts, video_id, title, published_at, channel, description, hashtags,
       category, views, likes, comments
FROM records
