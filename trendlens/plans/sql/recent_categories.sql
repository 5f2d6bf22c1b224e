WITH {decoded_records},
{sliding_window_metrics},
last_rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic_partition ORDER BY batch_id DESC, rank DESC) AS n
                   FROM category_board)
    WHERE n <= 10
)
SELECT topic_partition,
       (row_number() OVER (PARTITION BY topic_partition
                           ORDER BY total_views DESC, category ASC NULLS LAST, batch_id DESC))::INTEGER AS slot,
       batch_id, category, total_views
FROM last_rows
