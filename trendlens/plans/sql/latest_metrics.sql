WITH {decoded_records},
{sliding_window_metrics}
SELECT topic_partition, batch_id, total_views, total_likes, total_comments
FROM (SELECT *, row_number() OVER (PARTITION BY topic_partition ORDER BY batch_id DESC) AS n FROM metrics)
WHERE n = 1
