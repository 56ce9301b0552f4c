-- Every record of every well-formed notification, with its key decoded.
WITH payloads AS (
    SELECT delivery_id, received_at,
           CASE WHEN json_valid(payload) THEN json_extract(payload, '$.Records[*]') END AS records
    FROM object_notifications
), entries AS (
    SELECT delivery_id, received_at, unnest(records) AS record, unnest(range(len(records)))::INTEGER AS record_index
    FROM payloads
)
SELECT delivery_id, received_at, record_index,
       record ->> '$.eventName' AS event_name,
       record ->> '$.eventTime' AS event_time,
       record ->> '$.s3.bucket.name' AS bucket,
       record ->> '$.s3.object.key' AS encoded_key,
       url_decode(replace(encoded_key, '+', ' ')) AS object_key,
       try_cast(record ->> '$.s3.object.size' AS BIGINT) AS size_bytes
FROM entries
