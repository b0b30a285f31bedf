-- The batch metrics, without the time at which they were logged.
-- uses: model_verdicts
SELECT
    batch_id,
    count(*) AS total_records,
    count(*) FILTER (quality_status = 'VALID') AS valid_records,
    count(*) FILTER (quality_status = 'INVALID') AS invalid_records,
    count(*) FILTER (quality_status = 'DUPLICATE') AS duplicate_records,
    count(*) FILTER (quality_status = 'SCHEMA_VIOLATION') AS schema_violations,
    count(*) FILTER (regexp_matches(quality_reason, '(High amount|Isolation Forest) anomaly'))
        AS anomalies,
    100 * valid_records / total_records AS quality_score
FROM model_verdicts
GROUP BY batch_id
