-- uses: stored_weights AS weights, topics, matrix
SELECT avg(cosine_shared) AS mean_cosine FROM matrix
