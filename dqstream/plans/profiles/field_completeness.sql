-- uses: well_formed_messages, payload_members, expected_fields
WITH classified AS (
    SELECT
        batch_id, name,
        CASE
            WHEN kind IS NULL THEN 'absent'
            WHEN kind = 'NULL' THEN 'null'
            WHEN name = 'amount' AND kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'filled'
            WHEN name = 'amount' OR kind != 'VARCHAR' THEN 'wrong type'
            WHEN regexp_full_match(content, ' *') THEN 'blank'
            ELSE 'filled'
        END AS class
    FROM (SELECT *, unnest((SELECT list(name) FROM expected_fields)) AS name
        FROM well_formed_messages)
    LEFT JOIN payload_members USING (raw_json, name)
)
SELECT
    batch_id,
    name AS field_name,
    count(*) FILTER (class = 'absent') AS n_absent,
    count(*) FILTER (class = 'null') AS n_null,
    count(*) FILTER (class = 'wrong type') AS n_wrong_type,
    count(*) FILTER (class = 'blank') AS n_blank,
    count(*) FILTER (class = 'filled') AS n_filled
FROM classified
GROUP BY ALL
