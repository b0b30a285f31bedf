-- uses: dated_silver
SELECT
    *,
    100 * valid_records / total_records AS quality_score,
    100 * sum(valid_records) OVER week / sum(total_records) OVER week AS score_7d
FROM (
    SELECT
        msg_date,
        count(*) AS total_records,
        count(*) FILTER (quality_status = 'VALID') AS valid_records,
        count(*) FILTER (quality_status = 'INVALID') AS invalid_records,
        count(*) FILTER (quality_status = 'DUPLICATE') AS duplicate_records,
        count(*) FILTER (quality_status = 'SCHEMA_VIOLATION') AS schema_violations,
        count(*) FILTER (quality_status = 'ANOMALY') AS anomaly_records
    FROM dated_silver
    GROUP BY msg_date
)
WINDOW week AS (ORDER BY msg_date RANGE INTERVAL 6 DAYS PRECEDING)
