-- uses: amount_scores
WITH chosen AS (
    SELECT batch_id, model_id
    FROM (SELECT batch_id, max(msg_timestamp) AS closed_at FROM txn_feed GROUP BY batch_id)
    ASOF LEFT JOIN (SELECT saved_at, max(model_id) AS model_id FROM forest_models GROUP BY saved_at)
        ON closed_at >= saved_at
)
SELECT
    topic, msg_partition, msg_offset, batch_id, transaction_id, model_id, score,
    transaction_id IS NOT NULL
        AND count(*) FILTER (is_anomaly) OVER (PARTITION BY batch_id, transaction_id) > 0
            AS ml_anomaly
FROM rule_verdicts
JOIN chosen USING (batch_id)
LEFT JOIN amount_scores USING (model_id, amount)
