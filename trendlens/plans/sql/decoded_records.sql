parsed AS (
    SELECT topic_partition, msg_offset, timezone('UTC', sent_at) AS ts, payload,
        CASE
            WHEN payload IS NULL THEN 'null'
            WHEN NOT json_valid(payload) THEN 'not_json'
            WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
            WHEN coalesce(json_type(payload, '$.video_id'), '') <> 'VARCHAR' THEN 'no_video_id'
        END AS reason
    FROM topic_messages
),
records AS (
    SELECT topic_partition, msg_offset, ts,
        payload ->> '$.video_id' AS video_id,
        CASE WHEN json_type(payload, '$.title') = 'VARCHAR' THEN payload ->> '$.title' END AS title,
        CASE WHEN json_type(payload, '$.published_at') = 'VARCHAR'
                  AND regexp_full_match(payload ->> '$.published_at', '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
             THEN TRY_CAST(replace(rtrim(payload ->> '$.published_at', 'Z'), 'T', ' ') AS TIMESTAMP) END AS published_at,
        CASE WHEN json_type(payload, '$.channel') = 'VARCHAR' THEN payload ->> '$.channel' END AS channel,
        CASE WHEN json_type(payload, '$.description') = 'VARCHAR' THEN payload ->> '$.description' END AS description,
        CASE WHEN json_type(payload, '$.hashtags') = 'ARRAY'
             THEN list_transform(list_filter(json_extract(payload, '$.hashtags[*]'), lambda x: json_type(x) = 'VARCHAR'),
                                 lambda x: x ->> '$')
             ELSE []::VARCHAR[] END AS hashtags,
        CASE WHEN json_type(payload, '$.category') = 'VARCHAR' THEN payload ->> '$.category' END AS category,
        CASE WHEN json_type(payload, '$.views') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(payload ->> '$.views' AS BIGINT)
             WHEN json_type(payload, '$.views') = 'VARCHAR' AND regexp_full_match(payload ->> '$.views', '[0-9]+')
             THEN TRY_CAST(payload ->> '$.views' AS BIGINT) END AS views,
        CASE WHEN json_type(payload, '$.likes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(payload ->> '$.likes' AS BIGINT)
             WHEN json_type(payload, '$.likes') = 'VARCHAR' AND regexp_full_match(payload ->> '$.likes', '[0-9]+')
             THEN TRY_CAST(payload ->> '$.likes' AS BIGINT) END AS likes,
        CASE WHEN json_type(payload, '$.comments') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(payload ->> '$.comments' AS BIGINT)
             WHEN json_type(payload, '$.comments') = 'VARCHAR' AND regexp_full_match(payload ->> '$.comments', '[0-9]+')
             THEN TRY_CAST(payload ->> '$.comments' AS BIGINT) END AS comments
    FROM parsed
    WHERE reason IS NULL
),
complete AS (
    SELECT topic_partition, max(msg_offset) AS top FROM topic_messages GROUP BY topic_partition
),
batch_records AS (
    SELECT r.*, r.msg_offset // 25 AS batch_id
    FROM records r JOIN complete c USING (topic_partition)
    WHERE (r.msg_offset // 25) * 25 + 24 <= c.top
)
