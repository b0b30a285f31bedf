-- Each model's score from each of its split values, and from minus infinity, up to the next one.
-- uses: forest_leaf_ranges
WITH leaves AS (
    SELECT model_id, tree_no, coalesce(lo, '-inf') AS lo, path_length FROM forest_leaf_ranges
), probes AS (
    SELECT *
    FROM (SELECT DISTINCT model_id, lo AS from_amount FROM leaves)
    JOIN (SELECT DISTINCT model_id, tree_no FROM leaves) USING (model_id)
), summed AS (
    SELECT probes.model_id, from_amount, sum(path_length::DECIMAL(38, 18))::DOUBLE AS path_lengths
    FROM probes
    ASOF JOIN leaves
        ON probes.model_id = leaves.model_id AND probes.tree_no = leaves.tree_no
            AND from_amount >= lo
    GROUP BY ALL
)
SELECT
    model_id, from_amount,
    pow(2, -(path_lengths / n_trees) / if(
        sample_size > 2,
        2 * (ln(sample_size - 1) + 0.5772156649) - 2 * (sample_size - 1) / sample_size,
        1
    )) AS score,
    score > score_threshold AS is_anomaly
FROM summed
JOIN forest_models USING (model_id)
