-- uses: requests
SELECT delivery_id, record_index, bucket, object_key, job_date FROM requests
