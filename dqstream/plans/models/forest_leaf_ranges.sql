WITH RECURSIVE descent AS (
    SELECT *, NULL::DOUBLE AS lo, NULL::DOUBLE AS hi, 0 AS depth FROM forest_nodes WHERE node_no = 1
    UNION ALL
    SELECT
        child.*,
        if(child.node_no % 2 = 1, parent.split_value, parent.lo),
        if(child.node_no % 2 = 0, parent.split_value, parent.hi),
        parent.depth + 1
    FROM descent AS parent
    JOIN forest_nodes AS child
        ON child.model_id = parent.model_id AND child.tree_no = parent.tree_no
        AND child.node_no // 2 = parent.node_no
)
SELECT
    model_id, tree_no, node_no, lo, hi, depth,
    depth + CASE
        WHEN n_samples > 2
            THEN 2 * (ln(n_samples - 1) + 0.5772156649) - 2 * (n_samples - 1) / n_samples
        WHEN n_samples = 2 THEN 1
        ELSE 0
    END AS path_length
FROM descent
WHERE is_leaf
