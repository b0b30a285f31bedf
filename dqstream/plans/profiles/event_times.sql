-- Every feed message with the instant that its sender's clock names, if it names one.
-- uses: rule_verdicts
SELECT
    *,
    CASE
        WHEN regexp_full_match(
            transaction_timestamp,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)'
        )
        AND transaction_timestamp >= '0001'
        AND (transaction_timestamp[-1] = 'Z' OR transaction_timestamp[-5:] <= '18:00')
        THEN try_cast(transaction_timestamp AS TIMESTAMPTZ)
    END AS event_time
FROM rule_verdicts
