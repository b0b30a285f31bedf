SELECT * EXCLUDE (worst_score), 100 * valid_records / total_records AS quality_score, worst_score
FROM (
    SELECT
        (metric_timestamp[:13] || ':00:00+00')::TIMESTAMPTZ AS hour_start,
        count(*) AS n_batches,
        sum(total_records)::BIGINT AS total_records,
        sum(valid_records)::BIGINT AS valid_records,
        sum(invalid_records)::BIGINT AS invalid_records,
        sum(duplicate_records)::BIGINT AS duplicate_records,
        sum(schema_violations)::BIGINT AS schema_violations,
        sum(anomalies)::BIGINT AS anomalies,
        min(quality_score) AS worst_score
    FROM (SELECT DISTINCT * FROM metrics_history)
    GROUP BY hour_start
)
