SELECT (row_number() OVER (ORDER BY published_at DESC, video_id))::INTEGER AS rank, video_id,
       timezone('UTC', published_at) AS published_at
FROM video_catalog
WHERE kind = 'video' AND region = 'US' AND language = 'en' AND published_at IS NOT NULL
ORDER BY rank
LIMIT 150
