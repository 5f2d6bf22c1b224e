WITH {decoded_records},
placed AS (
    SELECT r.*, CAST(floor(epoch(ts) / 300) AS BIGINT) * 300 - k * 300 AS start_s
    FROM records r, range(12) AS t(k)
)
SELECT make_timestamp(start_s * 1000000) AS window_start, make_timestamp((start_s + 3600) * 1000000) AS window_end,
       count(*)::BIGINT AS records,
       coalesce(sum(views), 0)::BIGINT AS total_views,
       coalesce(sum(likes), 0)::BIGINT AS total_likes,
       coalesce(sum(comments), 0)::BIGINT AS total_comments
FROM placed
GROUP BY start_s
