-- uses: verdicts_per_rule_file
SELECT config_id, old_status, new_status, count(*) AS n_messages
FROM verdicts_per_rule_file
GROUP BY ALL
