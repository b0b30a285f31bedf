-- uses: rule_verdicts
SELECT topic, msg_partition, msg_offset, batch_id, quality_status, quality_reason, raw_json
FROM rule_verdicts
WHERE quality_status != 'VALID'
