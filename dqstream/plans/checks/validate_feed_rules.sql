-- uses: rule_verdicts
SELECT
    transaction_id, customer_id, amount, payment_method, location, transaction_timestamp, status,
    quality_status, quality_reason, topic, msg_partition, msg_offset
FROM rule_verdicts
