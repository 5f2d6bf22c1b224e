WITH {distinct_responses},
tagged AS (
    SELECT seq, video_id, regexp_extract_all(coalesce(description, ''), '#([\p{L}\p{N}_]+)', 1) AS tags
    FROM judged WHERE reason IS NULL
),
occ AS (SELECT seq, unnest(tags) AS tag, unnest(range(len(tags))) AS pos FROM tagged),
firsts AS (
    SELECT seq, pos, tag FROM (
        SELECT *, row_number() OVER (PARTITION BY tag ORDER BY seq, pos) AS n FROM occ
    ) WHERE n = 1
),
kept AS (SELECT seq, list(tag ORDER BY pos) AS hashtags FROM firsts GROUP BY seq)
SELECT t.seq, t.video_id, coalesce(k.hashtags, []::VARCHAR[]) AS hashtags
FROM tagged t LEFT JOIN kept k USING (seq)
