-- uses: requests
SELECT bucket, object_key,
       split_part(list_filter(string_split(object_key, '/'), lambda part: starts_with(part, 'dt='))[1], '=', 2)
           AS job_date,
       size_bytes, last_modified
FROM lake_objects ANTI JOIN requests USING (bucket, object_key)
WHERE starts_with(object_key, 'raw/') AND ends_with(object_key, '.parquet') AND contains(object_key, 'raw/dt=')
