WITH {distinct_responses}
SELECT h.poll_id, h.hit_position, h.video_id, h.polled_at
FROM video_hits h
WHERE NOT EXISTS (
    SELECT 1 FROM video_responses r WHERE r.poll_id = h.poll_id AND r.requested_id = h.video_id
)
