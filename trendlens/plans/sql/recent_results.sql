WITH {decoded_records},
{sliding_window_metrics}
SELECT topic_partition, slot, batch_id, rank, title, category, likes, views, comments
FROM (SELECT *, (row_number() OVER (PARTITION BY topic_partition ORDER BY batch_id DESC, rank DESC))::INTEGER AS slot
      FROM likes_board)
WHERE slot <= 10
