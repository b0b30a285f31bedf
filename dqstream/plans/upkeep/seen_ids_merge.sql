-- uses: rule_verdicts
SELECT
    transaction_id,
    count(*) > count(batch_id) AS from_history,
    min(batch_id) AS first_batch_id,
    max(batch_id) AS last_batch_id
FROM (
    SELECT transaction_id, batch_id FROM rule_verdicts
    UNION ALL
    SELECT transaction_id, NULL FROM silver_history
)
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
