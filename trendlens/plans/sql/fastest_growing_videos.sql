WITH {decoded_records},
numbered AS (
    SELECT video_id, title, views, ts::DATE AS day,
           row_number() OVER (PARTITION BY video_id ORDER BY ts, topic_partition, msg_offset) AS n
    FROM records WHERE views IS NOT NULL
),
closing AS (
    SELECT * FROM numbered QUALIFY row_number() OVER (PARTITION BY video_id, day ORDER BY n DESC) = 1
),
gains AS (
    SELECT c.day, c.video_id, c.title, c.views,
           c.views - coalesce(lag(c.views) OVER (PARTITION BY c.video_id ORDER BY c.n), f.views) AS gained
    FROM closing c JOIN numbered f ON f.video_id = c.video_id AND f.n = 1
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY gained DESC, video_id))::INTEGER AS rank,
       video_id, title, views, gained
FROM gains
QUALIFY rank <= 10
