-- The top-level members of every payload; of a repeated key, the last.
-- uses: payload_objects
SELECT raw_json, name, kind, content
FROM (
    SELECT
        raw_json,
        unnest(json_keys(document)) AS name,
        unnest(json_type(document, '$.*')) AS kind,
        unnest(json_extract_string(document, '$.*')) AS content,
        unnest(range(len(json_keys(document)))) AS place
    FROM payload_objects
)
QUALIFY place = max(place) OVER (PARTITION BY raw_json, name)
