WITH {decoded_records},
occ AS (
    SELECT topic_partition, batch_id, msg_offset, video_id, title,
           unnest(CASE WHEN len(hashtags) > 0 THEN hashtags ELSE ['none'] END) AS hashtag,
           unnest(range(greatest(len(hashtags), 1))) AS pos
    FROM batch_records
)
SELECT topic_partition, batch_id, msg_offset, pos::INTEGER AS pos, video_id || '_cluster' AS cluster_id,
       video_id, title, hashtag
FROM occ
