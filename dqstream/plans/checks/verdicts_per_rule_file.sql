-- The verdict of every feed message under every usable rule file.
-- uses: rule_verdicts, rule_config_load
SELECT
    topic, msg_partition, msg_offset, config_id,
    quality_status AS old_status,
    nullif(concat_ws(
        ', ',
        'Missing value: ' || missing_field,
        CASE WHEN amount <= 0 OR amount < min_amount THEN 'Invalid amount' END,
        CASE WHEN NOT list_contains(payment_methods, payment_method)
            THEN 'Invalid payment method' END,
        CASE WHEN NOT list_contains(statuses, status) THEN 'Invalid status' END
    ), '') AS faults,
    CASE
        WHEN old_status IN ('DUPLICATE', 'SCHEMA_VIOLATION') THEN old_status
        WHEN faults IS NOT NULL THEN 'INVALID'
        WHEN amount > max_amount THEN 'ANOMALY'
        ELSE 'VALID'
    END AS new_status,
    concat_ws(
        ', ',
        CASE WHEN is_duplicate THEN 'Duplicate transaction_id' END,
        schema_error,
        faults,
        CASE WHEN amount > max_amount THEN 'High amount anomaly' END
    ) AS new_reason
FROM rule_verdicts
JOIN rule_config_load ON usable
