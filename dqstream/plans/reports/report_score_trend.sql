SELECT
    row_number() OVER (ORDER BY metric_timestamp, quality_score) AS row_no,
    metric_timestamp, quality_score
FROM metrics_history
