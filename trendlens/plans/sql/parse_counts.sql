WITH {distinct_responses}
SELECT seq, views, likes, comments FROM counted WHERE has_statistics
