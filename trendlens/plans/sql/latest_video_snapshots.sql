WITH {decoded_records}
SELECT video_id,
       arg_max(title, (ts, topic_partition, msg_offset)) AS title,
       arg_max(channel, (ts, topic_partition, msg_offset)) AS channel,
       arg_max(category, (ts, topic_partition, msg_offset)) AS category,
       arg_max(views, (ts, topic_partition, msg_offset)) AS views,
       arg_max(likes, (ts, topic_partition, msg_offset)) AS likes,
       arg_max(comments, (ts, topic_partition, msg_offset)) AS comments,
       min(ts) AS first_seen, max(ts) AS last_seen, count(*)::BIGINT AS snapshots
FROM records
GROUP BY video_id
