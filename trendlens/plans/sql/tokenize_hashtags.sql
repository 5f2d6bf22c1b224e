WITH {decoded_records},
occ AS (
    SELECT topic_partition, batch_id, msg_offset, video_id,
           unnest(CASE WHEN len(hashtags) > 0 THEN hashtags ELSE ['none'] END) AS hashtag,
           unnest(range(greatest(len(hashtags), 1))) AS pos
    FROM batch_records
)
SELECT topic_partition, msg_offset, pos::INTEGER AS pos, batch_id, video_id, hashtag,
       list_filter(regexp_split_to_array(lower(hashtag), '\s+'), lambda t: length(t) > 0) AS tokens
FROM occ
