SELECT topic, msg_partition, msg_offset, msg_timestamp, decode(msg_value) AS raw_json, batch_id
FROM txn_feed
