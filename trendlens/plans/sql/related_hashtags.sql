WITH {decoded_records},
tags AS (
    SELECT DISTINCT video_id, lower(unnest(regexp_extract_all(coalesce(description, ''), '#([\p{L}\p{N}_]+)', 1))) AS hashtag
    FROM records
),
carried AS (SELECT hashtag, count(*) AS videos FROM tags GROUP BY hashtag),
pairs AS (
    SELECT a.hashtag, b.hashtag AS related, count(*) AS together
    FROM tags a JOIN tags b ON a.video_id = b.video_id AND a.hashtag <> b.hashtag GROUP BY ALL
),
scored AS (
    SELECT p.*, together / (a.videos + b.videos - together) AS similarity
    FROM pairs p JOIN carried a ON a.hashtag = p.hashtag JOIN carried b ON b.hashtag = p.related
)
SELECT hashtag, CAST(row_number() OVER w AS INTEGER) AS rank, related, together, similarity FROM scored
WINDOW w AS (PARTITION BY hashtag ORDER BY similarity DESC, together DESC, related)
QUALIFY rank <= 10
