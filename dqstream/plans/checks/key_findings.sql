-- The keys that each well-formed payload lacks or adds.
-- uses: payload_members, expected_fields
SELECT raw_json, 'missing' AS kind, name
FROM (SELECT raw_json, unnest((SELECT list(name) FROM expected_fields)) AS name
    FROM payload_objects WHERE well_formed)
ANTI JOIN payload_members USING (raw_json, name)
UNION ALL
SELECT raw_json, 'unexpected', name
FROM payload_members
JOIN payload_objects USING (raw_json)
WHERE well_formed AND name NOT IN (SELECT name FROM expected_fields)
