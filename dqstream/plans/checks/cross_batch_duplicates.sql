-- uses: rule_verdicts
SELECT
    topic, msg_partition, msg_offset, batch_id, transaction_id,
    if(transaction_id IS NULL, NULL, min(batch_id) OVER (PARTITION BY transaction_id))
        AS first_batch_id,
    if(transaction_id IS NULL, NULL, count(*) OVER (PARTITION BY transaction_id, batch_id))
        AS batch_copies,
    is_duplicate
FROM rule_verdicts
