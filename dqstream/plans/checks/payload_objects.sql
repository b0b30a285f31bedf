-- Every distinct payload, whether it is strictly one JSON object, and the object that a tolerant
-- reader finds in it once single quotes are replaced or trailing text is cut.
SELECT
    raw_json,
    coalesce(try(json_type(raw_json)) = 'OBJECT', false) AS well_formed,
    CASE 'OBJECT'
        WHEN try(json_type(raw_json)) THEN raw_json
        WHEN try(json_type(requoted)) THEN requoted
        WHEN try(json_type(shortened)) THEN shortened
    END AS document
FROM (
    SELECT
        raw_json,
        replace(raw_json, chr(39), '"') AS requoted,
        regexp_extract(raw_json, '(?s)^.*\}') AS shortened
    FROM (SELECT decode(msg_value) AS raw_json FROM txn_feed UNION SELECT raw_json
        FROM bronze_archive)
)
