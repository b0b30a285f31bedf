-- uses: rule_verdicts
SELECT
    topic, msg_partition, msg_offset, batch_id, transaction_id,
    max(batch_id) FILTER (transaction_id IS NOT NULL) OVER (
        PARTITION BY transaction_id ORDER BY batch_id RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING
    ) AS previous_batch_id,
    previous_batch_id IS NOT NULL AS is_duplicate
FROM rule_verdicts
