WITH {decoded_records},
{sliding_window_metrics},
last_rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic_partition ORDER BY batch_id DESC, rank DESC) AS n
                   FROM tag_board)
    WHERE n <= 10
),
counts AS (
    SELECT topic_partition, lower(hashtag) AS hashtag, count(*)::BIGINT AS occurrences
    FROM last_rows GROUP BY topic_partition, lower(hashtag)
)
SELECT topic_partition, hashtag, occurrences,
       occurrences / max(occurrences) OVER (PARTITION BY topic_partition) AS weight
FROM counts
