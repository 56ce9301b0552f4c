-- uses: notified_records
SELECT delivery_id, record_index, event_name, bucket, encoded_key, object_key
FROM notified_records
WHERE starts_with(event_name, 'ObjectCreated:') AND starts_with(object_key, 'raw/') AND ends_with(object_key, '.parquet')
