-- uses: metrics_hourly_rollup
WITH poor AS (
    SELECT
        *,
        lag(hour_start) OVER (ORDER BY hour_start) IS DISTINCT FROM hour_start - INTERVAL 1 HOUR
            AS opens
    FROM metrics_hourly_rollup
    WHERE 4 * valid_records < 3 * total_records
)
SELECT
    min(hour_start) AS started_at,
    max(hour_start) + INTERVAL 1 HOUR AS ended_at,
    count(*) AS n_hours,
    sum(total_records)::BIGINT AS total_records,
    100 * sum(valid_records) / sum(total_records) AS quality_score,
    CASE greatest(sum(invalid_records), sum(duplicate_records), sum(schema_violations),
        sum(anomalies))
        WHEN sum(invalid_records) THEN 'invalid_records'
        WHEN sum(duplicate_records) THEN 'duplicate_records'
        WHEN sum(schema_violations) THEN 'schema_violations'
        ELSE 'anomalies'
    END AS main_cause
FROM (SELECT *, count(*) FILTER (opens) OVER (ORDER BY hour_start) AS incident FROM poor)
GROUP BY incident
