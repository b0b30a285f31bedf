-- uses: rule_verdicts
SELECT
    topic, msg_partition, msg_offset, transaction_id,
    msg_timestamp AS broken_at,
    min(msg_timestamp) FILTER (NOT broken) OVER (
        PARTITION BY transaction_id ORDER BY epoch_us(msg_timestamp)
        RANGE BETWEEN 1 FOLLOWING AND 21600000000 FOLLOWING
    ) AS corrected_at
FROM rule_verdicts
WHERE transaction_id IS NOT NULL
QUALIFY broken
