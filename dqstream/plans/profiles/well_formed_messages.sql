-- uses: payload_objects
SELECT batch_id, raw_json, count(*) OVER (PARTITION BY batch_id) AS in_batch
FROM txn_feed
JOIN payload_objects ON decode(msg_value) = raw_json
WHERE well_formed
