-- uses: rule_verdicts
WITH quoted AS (
    SELECT raw_json, content::DOUBLE AS unquoted
    FROM payload_members
    WHERE name = 'amount' AND kind = 'VARCHAR' AND regexp_full_match(content, '[0-9]+(\.[0-9]+)?')
), mended AS (
    SELECT
        *,
        'abcdefghijklmnopqrstuvwxyz' AS letters,
        coalesce(unquoted, amount) AS new_amount,
        translate(trim(payment_method, ' ' || chr(160)), letters, upper(letters)) AS new_method,
        translate(trim(status, ' ' || chr(160)), letters, upper(letters)) AS new_status,
        nullif(concat_ws(
            ', ',
            'Missing value: ' || CASE
                WHEN transaction_id IS NULL THEN 'transaction_id'
                WHEN customer_id IS NULL THEN 'customer_id'
                WHEN new_amount IS NULL THEN 'amount'
                WHEN payment_method IS NULL THEN 'payment_method'
                WHEN location IS NULL THEN 'location'
                WHEN transaction_timestamp IS NULL THEN 'transaction_timestamp'
                WHEN status IS NULL THEN 'status'
            END,
            CASE WHEN new_amount <= 0 THEN 'Invalid amount' END,
            CASE WHEN new_method NOT IN ('UPI', 'CARD', 'NETBANKING', 'CASH')
                THEN 'Invalid payment method' END,
            CASE WHEN new_status NOT IN ('SUCCESS', 'FAILED', 'PENDING') THEN 'Invalid status' END
        ), '') AS faults
    FROM rule_verdicts
    LEFT JOIN quoted USING (raw_json)
    WHERE quality_status = 'INVALID'
)
SELECT
    topic, msg_partition, msg_offset, transaction_id,
    new_amount AS amount, new_method AS payment_method, new_status AS status,
    if(faults IS NOT NULL, 'INVALID', if(new_amount > 100000, 'ANOMALY', 'VALID'))
        AS quality_status,
    concat_ws(', ', faults, CASE WHEN new_amount > 100000 THEN 'High amount anomaly' END)
        AS quality_reason
FROM mended
WHERE unquoted IS NOT NULL OR new_method != mended.payment_method OR new_status != mended.status
