-- uses: rule_verdicts
SELECT topic, msg_partition, msg_offset, schema_error FROM rule_verdicts
