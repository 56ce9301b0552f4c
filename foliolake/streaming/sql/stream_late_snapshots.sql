-- uses: corrected_rows as layer, refined_layer
SELECT * FROM refined_layer
