SELECT
    topic, msg_partition,
    msg_offset + 1 AS first_missing,
    lead(msg_offset) OVER in_order - 1 AS last_missing,
    last_missing - msg_offset AS n_missing,
    msg_timestamp AS before_ts,
    lead(msg_timestamp) OVER in_order AS after_ts,
    lead(batch_id) OVER in_order < batch_id AS restarted
FROM (SELECT DISTINCT * FROM bronze_archive)
WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY n_missing > 0
