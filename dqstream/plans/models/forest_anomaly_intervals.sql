-- uses: scores_from_splits
SELECT
    model_id,
    (row_number() OVER (PARTITION BY model_id ORDER BY passed_below))::INT AS interval_no,
    nullif(min(from_amount), '-inf') AS lo,
    nullif(max(to_amount), 'inf') AS hi
FROM (
    SELECT
        *,
        coalesce(lead(from_amount) OVER upwards, 'inf') AS to_amount,
        count(*) FILTER (NOT is_anomaly) OVER upwards AS passed_below
    FROM scores_from_splits
    WINDOW upwards AS (PARTITION BY model_id ORDER BY from_amount)
)
WHERE is_anomaly
GROUP BY model_id, passed_below
