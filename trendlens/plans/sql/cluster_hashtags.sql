WITH {decoded_records},
occ AS (
    SELECT topic_partition, batch_id, video_id,
           unnest(CASE WHEN len(hashtags) > 0 THEN hashtags ELSE ['none'] END) AS hashtag
    FROM batch_records
),
tags AS (
    SELECT DISTINCT topic_partition, batch_id,
           CASE WHEN hashtag = 'none' THEN 'none_cluster' ELSE video_id || '_cluster' END AS cluster_id, hashtag
    FROM occ
)
SELECT topic_partition, batch_id, cluster_id, list(hashtag ORDER BY encode(hashtag)) AS hashtags_in_cluster
FROM tags
GROUP BY topic_partition, batch_id, cluster_id
