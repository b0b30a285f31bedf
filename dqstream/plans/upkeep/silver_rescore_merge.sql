-- uses: newest_model_scores
SELECT
    * EXCLUDE (reason),
    if(reason = '', 'VALID', 'ANOMALY') AS quality_status,
    reason AS quality_reason
FROM (
    SELECT
        topic, msg_partition, msg_offset, transaction_id, amount,
        quality_status AS old_status,
        concat_ws(
            ', ',
            CASE WHEN amount > 100000 THEN 'High amount anomaly' END,
            CASE WHEN is_anomaly AND transaction_id IS NOT NULL THEN 'Isolation Forest anomaly' END
        ) AS reason
    FROM silver_history
    LEFT JOIN newest_model_scores USING (amount)
    WHERE quality_status IN ('VALID', 'ANOMALY')
)
WHERE old_status != quality_status
