-- uses: rule_verdicts
WITH windowed AS (
    SELECT
        time_bucket(INTERVAL 15 MINUTES, msg_timestamp) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start,
        quality_status
    FROM rule_verdicts
)
SELECT
    window_start,
    sum(n)::BIGINT AS total_records,
    sum(if(quality_status = 'VALID', n, 0))::BIGINT AS valid_records,
    100 * valid_records / total_records AS quality_score,
    first(quality_status ORDER BY n DESC, quality_status) FILTER (quality_status != 'VALID')
        AS main_status
FROM (SELECT window_start, quality_status, count(*) AS n FROM windowed GROUP BY ALL)
GROUP BY window_start
HAVING total_records >= 20 AND 4 * valid_records < 3 * total_records
