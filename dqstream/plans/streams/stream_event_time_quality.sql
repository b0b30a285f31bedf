-- uses: batch_cutoffs
SELECT
    time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
    count(*) FILTER (NOT late) AS on_time_records,
    count(*) FILTER (NOT late AND quality_status = 'VALID') AS valid_records,
    count(*) FILTER (late) AS late_records,
    if(on_time_records = 0, 0, 100 * valid_records / on_time_records) AS quality_score
FROM (
    SELECT *, coalesce(event_time < cutoff, false) AS late
    FROM event_times
    JOIN batch_cutoffs USING (batch_id)
)
WHERE event_time IS NOT NULL
GROUP BY hour_start
