-- uses: model_verdicts
SELECT
    transaction_id, customer_id, amount, payment_method, location, transaction_timestamp, status,
    quality_status, quality_reason, topic, msg_partition, msg_offset, msg_timestamp, batch_id
FROM model_verdicts
