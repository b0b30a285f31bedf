-- uses: rule_verdicts
WITH baseline AS (
    SELECT amount FROM silver_history WHERE quality_status = 'VALID' AND isfinite(amount)
), deciles AS (
    SELECT list_transform(range(1, 10), lambda k: amounts[(k * len(amounts) + 9) // 10]) AS edges
    FROM (SELECT list(amount ORDER BY amount) AS amounts FROM baseline)
), binned AS (
    SELECT batch_id, len(list_filter(edges, lambda edge: edge < amount)) AS bin, count(*) AS n
    FROM (
        SELECT *, (SELECT edges FROM deciles) AS edges
        FROM (
            SELECT batch_id, amount FROM rule_verdicts WHERE amount > 0 AND amount <= 100000
            UNION ALL
            SELECT NULL, amount FROM baseline
        )
    )
    GROUP BY ALL
), shares AS (
    SELECT bins.batch_id, bins.bin, total, (coalesce(n, 0) + 0.5) / (total + 5) AS share
    FROM (SELECT batch_id, sum(n)::BIGINT AS total, unnest(range(10)) AS bin FROM binned GROUP BY 1)
        AS bins
    LEFT JOIN binned ON bins.batch_id IS NOT DISTINCT FROM binned.batch_id AND bins.bin = binned.bin
)
SELECT
    q.batch_id,
    q.total AS n_amounts,
    sum((q.share - p.share) * ln(q.share / p.share) ORDER BY bin) AS stability_index
FROM shares AS q
JOIN shares AS p USING (bin)
WHERE q.batch_id IS NOT NULL AND p.batch_id IS NULL
GROUP BY ALL
