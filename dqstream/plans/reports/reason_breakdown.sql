-- uses: dated_silver
WITH searched AS (
    SELECT
        msg_date,
        count(*) OVER (PARTITION BY msg_date) AS of_day,
        list_filter([
            'Duplicate transaction_id', 'Malformed JSON', 'Missing fields', 'Unexpected fields',
            'Missing value', 'Invalid amount', 'Invalid payment method', 'Invalid status',
            'High amount anomaly', 'Isolation Forest anomaly'
        ], lambda reason: contains(lower(quality_reason), lower(reason))) AS reasons
    FROM dated_silver
)
SELECT
    msg_date, reason,
    count(*) AS n_records,
    count(*) FILTER (len(reasons) = 1) AS sole_records,
    count(*) / max(of_day) AS share
FROM (SELECT *, unnest(reasons) AS reason FROM searched)
GROUP BY msg_date, reason
