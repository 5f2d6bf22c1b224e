WITH {decoded_records},
tags AS (
    SELECT make_timestamp(CAST(floor(epoch(ts) / 3600) AS BIGINT) * 3600 * 1000000) AS window_start, video_id,
           lower(unnest(regexp_extract_all(coalesce(description, ''), '#([\p{L}\p{N}_]+)', 1))) AS hashtag
    FROM records
),
per_tag AS (
    SELECT window_start, hashtag, count(DISTINCT video_id)::BIGINT AS videos, count(*)::BIGINT AS occurrences
    FROM tags GROUP BY window_start, hashtag
)
SELECT window_start, rank, hashtag, videos, occurrences
FROM (
    SELECT *, (row_number() OVER (PARTITION BY window_start
                                  ORDER BY videos DESC, occurrences DESC, encode(hashtag)))::INTEGER AS rank
    FROM per_tag
)
WHERE rank <= 10
