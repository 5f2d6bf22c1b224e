WITH {distinct_responses}
SELECT seq, reason FROM judged
