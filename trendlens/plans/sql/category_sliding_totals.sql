WITH {decoded_records},
ends AS (
    SELECT topic_partition, msg_offset // 25 AS batch_id, msg_offset AS last_offset,
           CAST(floor(epoch(sent_at)) AS BIGINT) AS now
    FROM topic_messages
    WHERE msg_offset % 25 = 24
),
secs AS (
    SELECT topic_partition, msg_offset, category, CAST(floor(epoch(ts)) AS BIGINT) AS s, views, likes, comments
    FROM records
)
SELECT e.topic_partition, e.batch_id, r.category,
       coalesce(sum(r.views), 0)::BIGINT AS total_views,
       coalesce(sum(r.likes), 0)::BIGINT AS total_likes,
       coalesce(sum(r.comments), 0)::BIGINT AS total_comments
FROM ends e
JOIN secs r
  ON r.topic_partition = e.topic_partition AND r.msg_offset <= e.last_offset
 AND r.s > e.now - 3600 AND r.s <= e.now
GROUP BY e.topic_partition, e.batch_id, r.category
