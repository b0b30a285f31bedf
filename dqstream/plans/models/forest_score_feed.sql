-- uses: newest_model_scores
SELECT topic, msg_partition, msg_offset, amount, score, coalesce(is_anomaly, false) AS is_anomaly
FROM rule_verdicts
LEFT JOIN newest_model_scores USING (amount)
