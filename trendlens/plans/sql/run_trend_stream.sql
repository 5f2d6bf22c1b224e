WITH {decoded_records},
{sliding_window_metrics}
SELECT topic_partition, batch_id, total_views, total_likes, total_comments FROM metrics
