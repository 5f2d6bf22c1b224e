ends AS (
    SELECT topic_partition, msg_offset // 25 AS batch_id, msg_offset AS last_offset,
           CAST(floor(epoch(sent_at)) AS BIGINT) AS now
    FROM topic_messages
    WHERE msg_offset % 25 = 24
),
secs AS (
    SELECT topic_partition, msg_offset, CAST(floor(epoch(ts)) AS BIGINT) AS s, views, likes, comments FROM records
),
metrics AS (
    SELECT e.topic_partition, e.batch_id,
           coalesce(sum(r.views), 0)::BIGINT AS total_views,
           coalesce(sum(r.likes), 0)::BIGINT AS total_likes,
           coalesce(sum(r.comments), 0)::BIGINT AS total_comments
    FROM ends e
    LEFT JOIN secs r
      ON r.topic_partition = e.topic_partition AND r.msg_offset <= e.last_offset
     AND r.s > e.now - 3600 AND r.s <= e.now
    GROUP BY e.topic_partition, e.batch_id
),
likes_board AS (
    SELECT * FROM (
        SELECT topic_partition, batch_id, msg_offset, title, category, likes, views, comments,
               (row_number() OVER (PARTITION BY topic_partition, batch_id
                                   ORDER BY likes DESC NULLS LAST, msg_offset))::INTEGER AS rank
        FROM batch_records)
    WHERE rank <= 10
),
views_board AS (
    SELECT * FROM (
        SELECT topic_partition, batch_id, msg_offset, title, category, likes, views, comments,
               (row_number() OVER (PARTITION BY topic_partition, batch_id
                                   ORDER BY views DESC NULLS LAST, msg_offset))::INTEGER AS rank
        FROM batch_records)
    WHERE rank <= 10
),
category_board AS (
    SELECT topic_partition, batch_id,
           (row_number() OVER (PARTITION BY topic_partition, batch_id
                               ORDER BY coalesce(sum(views), 0) DESC, category ASC NULLS LAST))::INTEGER AS rank,
           category, coalesce(sum(views), 0)::BIGINT AS total_views
    FROM batch_records
    GROUP BY topic_partition, batch_id, category
),
tag_board AS (
    SELECT * FROM (
        SELECT topic_partition, batch_id, hashtag,
               (row_number() OVER (PARTITION BY topic_partition, batch_id ORDER BY msg_offset, pos))::INTEGER AS rank
        FROM (SELECT topic_partition, batch_id, msg_offset, unnest(hashtags) AS hashtag,
                     unnest(range(len(hashtags))) AS pos FROM batch_records)
        WHERE regexp_full_match(hashtag, '[A-Za-z0-9_]+'))
    WHERE rank <= 10
)
