WITH {decoded_records},
{sliding_window_metrics},
complete_batches AS (
    SELECT topic_partition, msg_offset // 25 AS batch_id FROM topic_messages
    GROUP BY topic_partition, msg_offset // 25
    HAVING max(msg_offset) = (msg_offset // 25) * 25 + 24
),
stored AS (
    SELECT 'sliding_window_metrics' AS result_name, topic_partition, batch_id, count(*) AS n FROM metrics GROUP BY ALL
    UNION ALL SELECT 'top_videos_by_likes', topic_partition, batch_id, count(*) FROM likes_board GROUP BY ALL
    UNION ALL SELECT 'top_videos_by_views', topic_partition, batch_id, count(*) FROM views_board GROUP BY ALL
    UNION ALL SELECT 'top_categories', topic_partition, batch_id, count(*) FROM category_board GROUP BY ALL
    UNION ALL SELECT 'top_hashtags', topic_partition, batch_id, count(*) FROM tag_board GROUP BY ALL
),
names AS (
    SELECT * FROM (VALUES ('sliding_window_metrics'), ('top_videos_by_likes'), ('top_videos_by_views'),
                          ('top_categories'), ('top_hashtags')) AS v(result_name)
)
SELECT names.result_name, c.topic_partition, c.batch_id, coalesce(s.n, 0)::BIGINT AS stored_rows
FROM complete_batches c CROSS JOIN names
LEFT JOIN stored s ON s.result_name = names.result_name AND s.topic_partition = c.topic_partition
                  AND s.batch_id = c.batch_id
