WITH {distinct_responses}
SELECT seq, poll_id, ingest_ts, video_id, title,
       CASE WHEN regexp_full_match(published_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
            THEN TRY_CAST(replace(rtrim(published_text, 'Z'), 'T', ' ') AS TIMESTAMP) END AS published_at,
       channel_id, channel, coalesce(description, '') AS description, coalesce(category_id, '') AS category_id,
       views, likes, comments
FROM judged WHERE reason IS NULL
