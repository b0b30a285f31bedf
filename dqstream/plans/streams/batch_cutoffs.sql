-- Per batch, the event time before which a message is late.
-- uses: event_times
SELECT
    batch_id,
    max(max(event_time) FILTER (event_time <= msg_timestamp)) OVER (
        ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 1 HOUR AS cutoff
FROM event_times
GROUP BY batch_id
