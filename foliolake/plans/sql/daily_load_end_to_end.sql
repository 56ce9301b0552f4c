-- uses: reloaded_rows as layer, refined_layer
SELECT * FROM refined_layer SEMI JOIN stored_records USING (bucket, dt)
