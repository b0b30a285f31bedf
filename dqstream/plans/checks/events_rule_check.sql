WITH checked AS (
    SELECT
        event_id, ts, value,
        min(ts::DATE) OVER (PARTITION BY event_id) < ts::DATE AS is_duplicate,
        nullif(concat_ws(
            ', ',
            'Missing value: ' || CASE
                WHEN ts IS NULL THEN 'ts'
                WHEN user_id IS NULL THEN 'user_id'
                WHEN event_type IS NULL THEN 'event_type'
                WHEN value IS NULL THEN 'value'
                WHEN props IS NULL THEN 'props'
            END,
            CASE WHEN value <= 0 THEN 'Invalid value' END,
            CASE WHEN event_type NOT IN ('click', 'view', 'purchase', 'signup')
                THEN 'Invalid event type' END
        ), '') AS faults
    FROM events
)
SELECT
    event_id, ts,
    CASE
        WHEN is_duplicate THEN 'DUPLICATE'
        WHEN faults IS NOT NULL THEN 'INVALID'
        WHEN value > 300 THEN 'ANOMALY'
        ELSE 'VALID'
    END AS quality_status,
    concat_ws(
        ', ',
        CASE WHEN is_duplicate THEN 'Duplicate event_id' END,
        faults,
        CASE WHEN value > 300 THEN 'High value anomaly' END
    ) AS quality_reason
FROM checked
