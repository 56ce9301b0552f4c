-- uses: refined_layer
SELECT * FROM refined_layer
