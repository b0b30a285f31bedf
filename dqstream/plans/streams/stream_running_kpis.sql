-- uses: rule_verdicts
SELECT DISTINCT
    batch_id,
    count(*) OVER so_far AS total_records,
    count(*) FILTER (quality_status = 'VALID') OVER so_far AS valid_records,
    count(*) FILTER (quality_status = 'INVALID') OVER so_far AS invalid_records,
    count(*) FILTER (quality_status = 'DUPLICATE') OVER so_far AS duplicate_records,
    count(*) FILTER (quality_status = 'SCHEMA_VIOLATION') OVER so_far AS schema_violations,
    count(*) FILTER (quality_status = 'ANOMALY') OVER so_far AS anomaly_records,
    100 * valid_records / total_records AS quality_score
FROM rule_verdicts
WINDOW so_far AS (ORDER BY batch_id)
