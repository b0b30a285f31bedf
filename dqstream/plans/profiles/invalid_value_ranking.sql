-- uses: rule_verdicts
SELECT
    field_name,
    row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, bad_value) AS row_no,
    bad_value,
    count(*) AS n_messages,
    min(batch_id) AS first_batch_id,
    max(batch_id) AS last_batch_id
FROM (
    SELECT 'payment_method' AS field_name, payment_method AS bad_value, batch_id
    FROM rule_verdicts
    WHERE invalid_payment_method
    UNION ALL
    SELECT 'status', status, batch_id FROM rule_verdicts WHERE invalid_status
)
GROUP BY field_name, bad_value
QUALIFY row_no <= 20
