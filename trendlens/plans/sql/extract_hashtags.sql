WITH {distinct_responses}
SELECT seq, video_id, regexp_extract_all(coalesce(description, ''), '#([\p{L}\p{N}_]+)', 1) AS hashtags
FROM flat WHERE has_snippet
