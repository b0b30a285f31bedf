-- uses: model_verdicts
SELECT
    is_duplicate,
    schema_error IS NOT NULL AS has_schema_error,
    missing_field IS NOT NULL AS has_missing_value,
    invalid_amount, invalid_payment_method, invalid_status, amount_anomaly, ml_anomaly,
    quality_status,
    count(*) AS n_messages
FROM model_verdicts
GROUP BY ALL
