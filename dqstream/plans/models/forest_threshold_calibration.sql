-- uses: amount_scores
SELECT
    model_id,
    count(score) AS training_rows,
    max(percentile) AS new_threshold,
    count(*) FILTER (is_anomaly) AS flagged_before,
    count(*) FILTER (score > lower_neighbour) AS flagged_after
FROM forest_models
LEFT JOIN (
    SELECT *, max(if(place = (19 * (n - 1)) // 20, score, NULL)) OVER (PARTITION BY model_id)
        AS lower_neighbour
    FROM (
        SELECT
            model_id, score, is_anomaly,
            quantile_cont(score, 0.95) OVER model AS percentile,
            count(*) OVER model AS n,
            row_number() OVER (model ORDER BY score) - 1 AS place
        FROM silver_history
        JOIN amount_scores USING (amount)
        WHERE quality_status = 'VALID' AND isfinite(amount)
        WINDOW model AS (PARTITION BY model_id)
    )
) USING (model_id)
GROUP BY model_id
