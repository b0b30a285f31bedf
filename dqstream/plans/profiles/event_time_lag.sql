-- uses: event_times
SELECT
    * EXCLUDE (lags),
    lags[(len(lags) + 1) // 2] AS median_lag_us,
    lags[(95 * len(lags) + 99) // 100] AS p95_lag_us,
    lags[-1] AS max_lag_us
FROM (
    SELECT
        batch_id,
        count(*) AS n_messages,
        count(*) FILTER (lag IS NULL) AS n_unreadable,
        count(*) FILTER (lag < 0) AS n_future,
        count(*) FILTER (lag > 3600000000) AS n_over_hour,
        list(lag ORDER BY lag) FILTER (lag >= 0) AS lags
    FROM (SELECT batch_id, epoch_us(msg_timestamp) - epoch_us(event_time) AS lag FROM event_times)
    GROUP BY batch_id
)
