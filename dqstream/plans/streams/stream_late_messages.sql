-- uses: batch_cutoffs
SELECT topic, msg_partition, msg_offset, batch_id, transaction_id, event_time, cutoff
FROM event_times
JOIN batch_cutoffs USING (batch_id)
WHERE event_time < cutoff
