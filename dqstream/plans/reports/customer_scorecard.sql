WITH marked AS (
    SELECT
        *,
        quality_status IS DISTINCT FROM 'VALID' AS problem,
        count(*) OVER (PARTITION BY customer_id, quality_status) AS frequency
    FROM silver_history
    WHERE customer_id IS NOT NULL
)
SELECT
    customer_id,
    count(*) AS total_records,
    count(DISTINCT transaction_id) AS distinct_transactions,
    count(*) FILTER (problem) AS problem_records,
    coalesce(sum(amount) FILTER (problem AND isfinite(amount) AND amount > 0), 0) AS problem_amount,
    max(msg_timestamp) FILTER (problem) AS last_problem_at,
    any_value(quality_status ORDER BY frequency DESC, quality_status) FILTER (problem)
        AS top_problem,
    100 * (total_records - problem_records) / total_records AS quality_score
FROM marked
GROUP BY customer_id
