-- Every feed message with its verdict under the rules and the newest model.
-- uses: forest_anomalous_ids
SELECT
    rule_verdicts.* REPLACE (
        if(max_score IS NOT NULL AND quality_status = 'VALID', 'ANOMALY', quality_status)
            AS quality_status,
        concat_ws(
            ', ',
            nullif(quality_reason, ''),
            CASE WHEN max_score IS NOT NULL THEN 'Isolation Forest anomaly' END
        ) AS quality_reason
    ),
    max_score IS NOT NULL AS ml_anomaly
FROM rule_verdicts
LEFT JOIN forest_anomalous_ids USING (batch_id, transaction_id)
