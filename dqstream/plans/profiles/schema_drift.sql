-- uses: well_formed_messages, key_findings
SELECT
    batch_id, kind,
    name AS field_name,
    count(*) AS n_messages,
    count(*) / max(in_batch) AS share,
    min(batch_id) OVER (PARTITION BY kind, name) AS first_batch_id
FROM well_formed_messages
JOIN key_findings USING (raw_json)
GROUP BY batch_id, kind, name
