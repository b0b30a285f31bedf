-- Every distinct payload with its fields and the checks that need no other message.
-- uses: key_findings
WITH fields AS (
    SELECT
        raw_json,
        max(content) FILTER (name = 'transaction_id') AS transaction_id,
        max(content) FILTER (name = 'customer_id') AS customer_id,
        (max(content) FILTER (name = 'amount' AND kind IN ('DOUBLE', 'BIGINT', 'UBIGINT')))::DOUBLE
            AS amount,
        max(content) FILTER (name = 'payment_method') AS payment_method,
        max(content) FILTER (name = 'location') AS location,
        max(content) FILTER (name = 'transaction_timestamp') AS transaction_timestamp,
        max(content) FILTER (name = 'status') AS status
    FROM payload_members
    GROUP BY raw_json
), listed AS (
    SELECT
        raw_json,
        string_agg(name, ', ' ORDER BY name) FILTER (kind = 'missing') AS missing,
        string_agg(name, ', ' ORDER BY name) FILTER (kind = 'unexpected') AS unexpected
    FROM key_findings
    GROUP BY raw_json
)
SELECT
    raw_json,
    fields.* EXCLUDE (raw_json),
    CASE
        WHEN NOT well_formed THEN 'Malformed JSON'
        ELSE coalesce('Missing fields: ' || missing, 'Unexpected fields: ' || unexpected)
    END AS schema_error,
    CASE
        WHEN transaction_id IS NULL THEN 'transaction_id'
        WHEN customer_id IS NULL THEN 'customer_id'
        WHEN amount IS NULL THEN 'amount'
        WHEN payment_method IS NULL THEN 'payment_method'
        WHEN location IS NULL THEN 'location'
        WHEN transaction_timestamp IS NULL THEN 'transaction_timestamp'
        WHEN status IS NULL THEN 'status'
    END AS missing_field,
    coalesce(amount <= 0, false) AS invalid_amount,
    coalesce(payment_method NOT IN ('UPI', 'CARD', 'NETBANKING', 'CASH'), false)
        AS invalid_payment_method,
    coalesce(status NOT IN ('SUCCESS', 'FAILED', 'PENDING'), false) AS invalid_status,
    coalesce(amount > 100000, false) AS amount_anomaly,
    schema_error IS NOT NULL OR missing_field IS NOT NULL
        OR invalid_amount OR invalid_payment_method OR invalid_status AS broken
FROM payload_objects
LEFT JOIN fields USING (raw_json)
LEFT JOIN listed USING (raw_json)
