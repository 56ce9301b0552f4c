-- The notified records that ask for a refinement.
-- uses: routed_records
SELECT * FROM routed_records WHERE verdict = 'accepted'
