-- Every feed message with its fields, checks and verdict under the built-in rules.
-- uses: payload_verdicts
SELECT
    *,
    if(is_duplicate, 'DUPLICATE', own_status) AS quality_status,
    concat_ws(', ', CASE WHEN is_duplicate THEN 'Duplicate transaction_id' END, own_reason)
        AS quality_reason
FROM (
    SELECT
        * EXCLUDE (msg_value),
        transaction_id IS NOT NULL
            AND min(batch_id) OVER (PARTITION BY transaction_id) < batch_id AS is_duplicate
    FROM txn_feed
    JOIN payload_verdicts ON decode(msg_value) IS NOT DISTINCT FROM raw_json
)
