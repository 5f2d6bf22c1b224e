WITH {distinct_responses},
answers AS (
    SELECT poll_id, requested_id, bool_or(reason IS NULL) AS usable, arg_max(coalesce(reason, ''), seq) AS reason
    FROM judged GROUP BY ALL
),
asked AS (SELECT DISTINCT poll_id, video_id, CAST(polled_at AS DATE) AS day FROM video_hits),
outcomes AS (
    SELECT day, CASE WHEN usable THEN 'published' ELSE coalesce(reason, 'no_response') END AS outcome
    FROM asked LEFT JOIN answers ON asked.poll_id = answers.poll_id AND video_id = requested_id
),
counts AS (SELECT day, outcome, count(*) AS hits FROM outcomes GROUP BY day, outcome)
SELECT day, outcome, hits, hits / sum(hits) OVER (PARTITION BY day) AS share FROM counts
