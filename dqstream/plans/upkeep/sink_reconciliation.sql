WITH entries AS (
    SELECT 'bronze' AS side, msg_timestamp AS instant, (topic, msg_partition,
        msg_offset) AS message, 0 AS logged
    FROM bronze_archive
    UNION ALL
    SELECT 'silver', msg_timestamp, (topic, msg_partition, msg_offset), 0 FROM silver_history
    UNION ALL
    SELECT 'metrics', metric_timestamp::TIMESTAMPTZ, NULL, total_records FROM metrics_history
)
SELECT
    make_timestamp(epoch_us(instant))::DATE AS msg_date,
    count(*) FILTER (side = 'bronze') AS bronze_rows,
    count(DISTINCT message) FILTER (side = 'bronze') AS bronze_messages,
    count(*) FILTER (side = 'silver') AS silver_rows,
    count(DISTINCT message) FILTER (side = 'silver') AS silver_messages,
    count(DISTINCT message) FILTER (side = 'bronze' AND sides = 1) AS bronze_only,
    count(DISTINCT message) FILTER (side = 'silver' AND sides = 1) AS silver_only,
    sum(logged)::BIGINT AS logged_records
FROM (SELECT *, count(DISTINCT side) OVER (PARTITION BY message) AS sides FROM entries)
GROUP BY msg_date
