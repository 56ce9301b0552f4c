-- uses: notified_records
SELECT delivery_id, record_index, event_name, bucket, encoded_key, object_key FROM notified_records
