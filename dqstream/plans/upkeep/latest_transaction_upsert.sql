-- uses: rule_verdicts
SELECT
    transaction_id, customer_id, amount, payment_method, location, transaction_timestamp, status,
    msg_timestamp,
    CASE
        WHEN NOT from_feed THEN 'kept'
        WHEN bool_and(from_feed) OVER (PARTITION BY transaction_id) THEN 'inserted'
        ELSE 'updated'
    END AS outcome
FROM (
    SELECT *, false AS from_feed FROM silver_history WHERE quality_status IN ('VALID', 'ANOMALY')
    UNION ALL BY NAME
    SELECT *, true AS from_feed FROM rule_verdicts WHERE NOT broken
)
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY msg_timestamp DESC, topic DESC, msg_partition DESC, msg_offset DESC, from_feed DESC,
        customer_id, amount, payment_method, location, transaction_timestamp, status
) = 1
