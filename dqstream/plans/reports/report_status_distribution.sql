SELECT
    quality_status,
    count(*) AS n_records,
    row_number() OVER (ORDER BY count(*) DESC, quality_status) AS row_no
FROM silver_history
WHERE quality_status IS NOT NULL
GROUP BY quality_status
