-- uses: refined_layer, requests
SELECT * FROM refined_layer
SEMI JOIN requests ON requests.bucket = refined_layer.bucket AND job_date = data_pregao::VARCHAR
