-- uses: rule_verdicts
SELECT
    topic, msg_partition, msg_offset,
    transaction_id, customer_id, amount, payment_method, location, transaction_timestamp, status
FROM rule_verdicts
