-- uses: rule_verdicts
WITH bad AS (
    SELECT
        msg_key, msg_timestamp, quality_status,
        msg_timestamp - INTERVAL 30 MINUTES
            >= lag(msg_timestamp) OVER (PARTITION BY msg_key ORDER BY msg_timestamp) AS opens
    FROM rule_verdicts
    WHERE msg_key IS NOT NULL AND quality_status != 'VALID'
)
SELECT
    msg_key,
    min(msg_timestamp) AS first_at,
    max(msg_timestamp) AS last_at,
    count(*) AS n_messages,
    count(DISTINCT quality_status) AS n_statuses
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY msg_key ORDER BY msg_timestamp) AS burst
    FROM bad
)
GROUP BY msg_key, burst
HAVING n_messages >= 3
