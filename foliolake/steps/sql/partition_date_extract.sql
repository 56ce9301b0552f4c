-- uses: routed_records
SELECT delivery_id, record_index, event_name, bucket, encoded_key, object_key, job_date FROM routed_records
