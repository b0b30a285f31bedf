WITH parts AS (
    SELECT
        config_id,
        if(json_valid(config_json), config_json, NULL)::JSON AS file,
        file -> 'quality_injection_rates' AS rates,
        file -> 'business_rules' AS rules
    FROM rule_configs
)
-- Going through the JSON text keeps the quotes of a string, which is then no number.
SELECT
    config_id,
    try_cast((file -> 'generation_interval_seconds')::VARCHAR AS DOUBLE) AS interval_seconds,
    try_cast((rates -> 'normal')::VARCHAR AS DOUBLE) AS normal_rate,
    try_cast((rates -> 'missing_value')::VARCHAR AS DOUBLE) AS missing_value_rate,
    try_cast((rates -> 'duplicate')::VARCHAR AS DOUBLE) AS duplicate_rate,
    try_cast((rates -> 'invalid_value')::VARCHAR AS DOUBLE) AS invalid_value_rate,
    try_cast((rates -> 'schema_violation')::VARCHAR AS DOUBLE) AS schema_violation_rate,
    try_cast((rates -> 'anomaly')::VARCHAR AS DOUBLE) AS anomaly_rate,
    try_cast((rules -> 'min_transaction_amount')::VARCHAR AS DOUBLE) AS min_amount,
    try_cast((rules -> 'max_transaction_amount')::VARCHAR AS DOUBLE) AS max_amount,
    if(json_type(rules, 'valid_payment_methods') = 'ARRAY', rules ->> '$.valid_payment_methods[*]',
        NULL) AS payment_methods,
    if(json_type(rules, 'valid_statuses') = 'ARRAY', rules ->> '$.valid_statuses[*]', NULL)
        AS statuses,
    coalesce(min_amount <= max_amount, false)
        AND payment_methods IS NOT NULL AND statuses IS NOT NULL AS usable
FROM parts
