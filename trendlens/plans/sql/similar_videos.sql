WITH {decoded_records},
tags AS (
    SELECT DISTINCT video_id, lower(unnest(regexp_extract_all(coalesce(description, ''), '#([\p{L}\p{N}_]+)', 1))) AS hashtag
    FROM records
),
weights AS (
    SELECT hashtag, ln(((SELECT count(DISTINCT video_id) FROM records) + 1) / (count(*) + 1)) ^ 2 AS w FROM tags GROUP BY hashtag
),
weighted AS (SELECT video_id, hashtag, w FROM tags JOIN weights USING (hashtag)),
norms AS (SELECT video_id, sqrt(sum(w)) AS norm FROM weighted GROUP BY video_id),
pairs AS (
    SELECT a.video_id, b.video_id AS similar_id, CAST(count(*) AS INTEGER) AS common_tags, sum(a.w) AS dot
    FROM weighted a JOIN weighted b ON a.hashtag = b.hashtag AND a.video_id <> b.video_id GROUP BY ALL
),
scored AS (
    SELECT p.*, CASE WHEN a.norm * b.norm > 0 THEN round(dot / (a.norm * b.norm), 9) ELSE 0 END AS similarity
    FROM pairs p JOIN norms a ON a.video_id = p.video_id JOIN norms b ON b.video_id = p.similar_id
)
SELECT video_id, CAST(row_number() OVER w AS INTEGER) AS rank, similar_id, common_tags, similarity FROM scored WHERE similarity > 0
WINDOW w AS (PARTITION BY video_id ORDER BY similarity DESC, similar_id)
QUALIFY rank <= 10
