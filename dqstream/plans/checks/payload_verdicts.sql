-- The verdict that each distinct payload gets if it is no duplicate.
-- uses: payload_checks
SELECT
    *,
    CASE
        WHEN schema_error IS NOT NULL THEN 'SCHEMA_VIOLATION'
        WHEN broken THEN 'INVALID'
        WHEN amount_anomaly THEN 'ANOMALY'
        ELSE 'VALID'
    END AS own_status,
    nullif(concat_ws(
        ', ',
        schema_error,
        'Missing value: ' || missing_field,
        CASE WHEN invalid_amount THEN 'Invalid amount' END,
        CASE WHEN invalid_payment_method THEN 'Invalid payment method' END,
        CASE WHEN invalid_status THEN 'Invalid status' END,
        CASE WHEN amount_anomaly THEN 'High amount anomaly' END
    ), '') AS own_reason
FROM payload_checks
