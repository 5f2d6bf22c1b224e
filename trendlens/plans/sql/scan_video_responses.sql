WITH {distinct_responses}
SELECT seq, poll_id, requested_id, ingest_ts, item_count, video_id, title, published_text, channel_id, channel,
       description, category_id, view_count, like_count, comment_count
FROM flat
