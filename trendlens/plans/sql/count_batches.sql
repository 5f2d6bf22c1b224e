WITH {decoded_records}
SELECT topic_partition, msg_offset // 25 AS batch_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*)::INTEGER AS messages, count(*) FILTER (WHERE reason IS NULL)::INTEGER AS records,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM parsed
GROUP BY topic_partition, msg_offset // 25
HAVING max(msg_offset) = (msg_offset // 25) * 25 + 24
