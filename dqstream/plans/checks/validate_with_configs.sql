-- uses: verdicts_per_rule_file
WITH starts AS (
    SELECT valid_from, max(config_id) AS config_id
    FROM rule_configs
    JOIN rule_config_load USING (config_id)
    WHERE usable
    GROUP BY valid_from
)
SELECT
    topic, msg_partition, msg_offset, config_id,
    coalesce(new_status, quality_status) AS quality_status,
    coalesce(new_reason, quality_reason) AS quality_reason
FROM rule_verdicts
ASOF LEFT JOIN starts ON msg_timestamp >= valid_from
LEFT JOIN verdicts_per_rule_file USING (topic, msg_partition, msg_offset, config_id)
