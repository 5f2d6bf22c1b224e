WITH {distinct_responses},
tagged AS (
    SELECT seq, video_id, ingest_ts, regexp_extract_all(coalesce(description, ''), '#([\p{L}\p{N}_]+)', 1) AS tags
    FROM judged WHERE reason IS NULL
),
occ AS (SELECT seq, video_id, ingest_ts, unnest(tags) AS tag, unnest(range(len(tags))) AS pos FROM tagged)
SELECT tag AS hashtag,
       arg_min(seq, seq * 100000 + pos) AS first_seq,
       arg_min(video_id, seq * 100000 + pos) AS first_video_id,
       arg_min(ingest_ts, seq * 100000 + pos) AS first_seen_at,
       count(*)::BIGINT AS occurrences,
       count(DISTINCT video_id)::BIGINT AS videos
FROM occ GROUP BY tag
