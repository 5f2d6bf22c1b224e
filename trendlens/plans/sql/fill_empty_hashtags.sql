WITH {decoded_records}
SELECT topic_partition, msg_offset, batch_id, video_id, title,
       CASE WHEN len(hashtags) > 0 THEN hashtags ELSE ['none'] END AS hashtags
FROM batch_records
