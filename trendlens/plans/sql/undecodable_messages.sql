WITH {decoded_records}
SELECT topic_partition, msg_offset, ts, payload, reason FROM parsed WHERE reason IS NOT NULL
