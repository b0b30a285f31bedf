-- uses: amount_scores
WITH compared AS (
    SELECT
        older.model_id AS old_model_id, newer.model_id AS new_model_id,
        older.is_anomaly AS by_old, newer.is_anomaly AS by_new,
        abs(older.score - newer.score) AS gap
    FROM rule_verdicts
    JOIN amount_scores AS older USING (amount)
    JOIN amount_scores AS newer USING (amount)
)
SELECT
    old_model_id, new_model_id,
    count(*) FILTER (by_old AND by_new) AS flagged_both,
    count(*) FILTER (by_old AND NOT by_new) AS only_old,
    count(*) FILTER (NOT by_old AND by_new) AS only_new,
    count(*) FILTER (NOT by_old AND NOT by_new) AS flagged_neither,
    avg(gap) AS mean_score_gap
FROM (
    SELECT older.model_id AS old_model_id, newer.model_id AS new_model_id
    FROM forest_models AS older
    JOIN forest_models AS newer ON older.model_id < newer.model_id
)
LEFT JOIN compared USING (old_model_id, new_model_id)
GROUP BY ALL
