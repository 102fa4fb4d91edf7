-- uses: stored_weights
SELECT * FROM stored_weights
