resp AS (
    SELECT DISTINCT ON (seq) seq, poll_id, requested_id, timezone('UTC', ingest_ts) AS ingest_ts, items
    FROM video_responses
),
flat AS (
    SELECT seq, poll_id, requested_id, ingest_ts,
        CAST(len(items) AS INTEGER) AS item_count,
        coalesce(items[1] IS NOT NULL, false) AS has_item,
        coalesce(items[1].snippet IS NOT NULL, false) AS has_snippet,
        coalesce(items[1].statistics IS NOT NULL, false) AS has_statistics,
        items[1].id AS video_id,
        items[1].snippet.title AS title,
        items[1].snippet.publishedAt AS published_text,
        items[1].snippet.channelId AS channel_id,
        items[1].snippet.channelTitle AS channel,
        items[1].snippet.description AS description,
        items[1].snippet.categoryId AS category_id,
        items[1].statistics.viewCount AS view_count,
        items[1].statistics.likeCount AS like_count,
        items[1].statistics.commentCount AS comment_count
    FROM resp
),
counted AS (
    SELECT *,
        CASE WHEN view_count IS NULL THEN 0
             WHEN regexp_full_match(regexp_replace(view_count, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
             THEN TRY_CAST(regexp_replace(view_count, '^\s+|\s+$', '', 'g') AS BIGINT) END AS views,
        CASE WHEN like_count IS NULL THEN 0
             WHEN regexp_full_match(regexp_replace(like_count, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
             THEN TRY_CAST(regexp_replace(like_count, '^\s+|\s+$', '', 'g') AS BIGINT) END AS likes,
        CASE WHEN comment_count IS NULL THEN 0
             WHEN regexp_full_match(regexp_replace(comment_count, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
             THEN TRY_CAST(regexp_replace(comment_count, '^\s+|\s+$', '', 'g') AS BIGINT) END AS comments
    FROM flat
),
judged AS (
    SELECT *,
        CASE WHEN NOT has_item THEN 'no_items'
             WHEN NOT has_snippet THEN 'no_snippet'
             WHEN NOT has_statistics THEN 'no_statistics'
             WHEN video_id IS NULL OR title IS NULL OR published_text IS NULL OR channel IS NULL THEN 'missing_field'
             WHEN views IS NULL OR likes IS NULL OR comments IS NULL THEN 'bad_count'
        END AS reason
    FROM counted
),
hits AS (
    SELECT poll_id, timezone('UTC', polled_at) AS polled_at, (pos - 1)::INTEGER AS hit_position,
           items[pos].id.videoId AS video_id, items[pos].id.kind AS kind
    FROM (SELECT poll_id, polled_at, items, unnest(range(1, len(items) + 1)) AS pos FROM search_polls)
),
video_hits AS (
    SELECT poll_id, polled_at, hit_position, video_id FROM hits WHERE kind = 'video' AND video_id IS NOT NULL
),
latest_lists AS (
    SELECT DISTINCT ON (region) region, items FROM category_responses ORDER BY region, fetched_at DESC
),
category_entries AS (
    SELECT region, items[pos].id AS category_id, items[pos].snippet.title AS category,
           items[pos].snippet.assignable AS assignable, pos
    FROM (SELECT region, items, unnest(range(1, len(items) + 1)) AS pos FROM latest_lists)
    WHERE items[pos].snippet IS NOT NULL AND items[pos].id IS NOT NULL
),
categories AS (
    SELECT DISTINCT ON (region, category_id) region, category_id, category, assignable
    FROM category_entries ORDER BY region, category_id, pos DESC
)
