WITH {distinct_responses},
first_hit AS (
    SELECT poll_id, video_id, min(hit_position) AS hit_position, min(polled_at) AS polled_at
    FROM video_hits GROUP BY poll_id, video_id
)
SELECT r.seq, r.poll_id, r.requested_id AS video_id, h.hit_position, h.polled_at
FROM flat r JOIN first_hit h ON h.poll_id = r.poll_id AND h.video_id = r.requested_id
