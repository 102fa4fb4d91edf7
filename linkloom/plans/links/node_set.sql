-- uses: stored_edges AS edges
SELECT src AS node FROM edges UNION SELECT dst FROM edges
