SELECT
    make_timestamp(epoch_us(msg_timestamp))::DATE AS msg_date,
    topic, msg_partition,
    sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after,
    min(msg_offset) AS min_offset,
    max(msg_offset) AS max_offset,
    sum(coalesce(strlen(raw_json), 0))::BIGINT AS payload_bytes
FROM (SELECT *, count(*) AS copies FROM bronze_archive GROUP BY ALL)
GROUP BY ALL
