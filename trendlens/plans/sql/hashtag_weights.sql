WITH {decoded_records},
tags AS (
    SELECT lower(unnest(regexp_extract_all(coalesce(description, ''), '#([\p{L}\p{N}_]+)', 1))) AS hashtag
    FROM records
),
counts AS (SELECT hashtag, count(*)::BIGINT AS occurrences FROM tags GROUP BY hashtag)
SELECT hashtag, occurrences, occurrences / (SELECT max(occurrences) FROM counts) AS weight FROM counts
