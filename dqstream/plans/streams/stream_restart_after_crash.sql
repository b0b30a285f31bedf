-- uses: model_verdicts
SELECT
    batch_id,
    count(*) AS bronze_rows,
    count(*) AS silver_rows,
    count(*) AS result_rows,
    1::BIGINT AS metric_rows,
    count(*) FILTER (quality_status = 'VALID') AS valid_records,
    count(*) FILTER (quality_status = 'DUPLICATE') AS duplicate_records,
    count(DISTINCT transaction_id) FILTER (NOT is_duplicate) AS new_ids
FROM model_verdicts
GROUP BY batch_id
