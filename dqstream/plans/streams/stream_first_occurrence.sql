-- uses: rule_verdicts
SELECT
    transaction_id, customer_id, amount, payment_method, location, transaction_timestamp, status,
    topic, msg_partition, msg_offset, msg_timestamp, batch_id
FROM rule_verdicts
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY batch_id, msg_timestamp, topic, msg_partition, msg_offset
) = 1
