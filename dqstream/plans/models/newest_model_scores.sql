-- uses: amount_scores
SELECT amount, score, is_anomaly
FROM amount_scores
WHERE model_id = (SELECT max(model_id) FROM forest_models)
