SELECT topic, msg_partition, silent_from, resumed_at, pause // 1000000 AS silent_seconds
FROM (
    SELECT
        topic, msg_partition,
        msg_timestamp AS silent_from,
        lead(msg_timestamp) OVER (PARTITION BY topic, msg_partition ORDER BY msg_timestamp)
            AS resumed_at,
        epoch_us(coalesce(resumed_at, max(msg_timestamp) OVER ())) - epoch_us(msg_timestamp)
            AS pause
    FROM txn_feed
)
WHERE pause > 3600000000
