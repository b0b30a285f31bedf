-- A value is wrapped in a list so that null counts as one.
-- uses: rule_verdicts
SELECT
    transaction_id,
    count(*) AS n_messages,
    count(DISTINCT batch_id) AS n_batches,
    count(DISTINCT (customer_id, amount, payment_method, location, transaction_timestamp, status))
        AS n_versions,
    concat_ws(
        ', ',
        CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
        CASE WHEN count(DISTINCT [amount]) > 1 THEN 'amount' END,
        CASE WHEN count(DISTINCT [payment_method]) > 1 THEN 'payment_method' END,
        CASE WHEN count(DISTINCT [location]) > 1 THEN 'location' END,
        CASE WHEN count(DISTINCT [transaction_timestamp]) > 1 THEN 'transaction_timestamp' END,
        CASE WHEN count(DISTINCT [status]) > 1 THEN 'status' END
    ) AS differing_fields
FROM rule_verdicts
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING n_messages > 1
