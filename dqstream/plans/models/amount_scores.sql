-- Every model's score for every amount in the feed or in Silver.
-- uses: rule_verdicts, scores_from_splits
SELECT probes.model_id, amount, score, is_anomaly
FROM (
    SELECT amount, unnest((SELECT list(model_id) FROM forest_models)) AS model_id
    FROM (SELECT amount FROM rule_verdicts UNION SELECT amount FROM silver_history)
    WHERE NOT isnan(amount)
) AS probes
ASOF JOIN scores_from_splits AS steps ON probes.model_id = steps.model_id AND amount >= from_amount
