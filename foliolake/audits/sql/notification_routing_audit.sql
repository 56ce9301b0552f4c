-- uses: routed_records
SELECT delivery_id, coalesce(record_index, -1) AS record_index, event_name, bucket, object_key,
       coalesce(verdict, 'no_records') AS verdict
FROM object_notifications LEFT JOIN routed_records USING (delivery_id)
