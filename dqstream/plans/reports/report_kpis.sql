SELECT
    count(*) AS total_records,
    count(*) FILTER (quality_status = 'VALID') AS valid_records,
    count(*) FILTER (quality_status = 'INVALID') AS invalid_records,
    count(*) FILTER (quality_status = 'DUPLICATE') AS duplicate_records,
    count(*) FILTER (quality_status = 'ANOMALY') AS anomaly_records,
    if(total_records = 0, 0, 100 * valid_records / total_records) AS quality_score
FROM silver_history
