-- uses: payload_verdicts
WITH missing AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, msg_timestamp, raw_json AS payload
    FROM bronze_archive
    ANTI JOIN silver_history USING (topic, msg_partition, msg_offset)
)
SELECT
    transaction_id, customer_id, amount, payment_method, location, transaction_timestamp, status,
    if(is_duplicate, 'DUPLICATE', own_status) AS quality_status,
    concat_ws(', ', CASE WHEN is_duplicate THEN 'Duplicate transaction_id' END, own_reason)
        AS quality_reason,
    topic, msg_partition, msg_offset, msg_timestamp
FROM (
    SELECT *, transaction_id IN (SELECT transaction_id FROM silver_history) AS is_duplicate
    FROM missing
    JOIN payload_verdicts ON payload IS NOT DISTINCT FROM raw_json
)
