-- uses: newest_model_scores
SELECT
    batch_id, transaction_id,
    count(*) FILTER (is_anomaly) AS anomalous_messages,
    count(*) AS flagged_messages,
    max(score) AS max_score
FROM rule_verdicts
LEFT JOIN newest_model_scores USING (amount)
WHERE transaction_id IS NOT NULL
GROUP BY ALL
HAVING anomalous_messages > 0
