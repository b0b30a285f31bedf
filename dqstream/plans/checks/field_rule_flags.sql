-- uses: rule_verdicts
SELECT
    topic, msg_partition, msg_offset,
    missing_field, invalid_amount, invalid_payment_method, invalid_status, amount_anomaly
FROM rule_verdicts
