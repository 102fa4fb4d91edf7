-- uses: delivered_persons
SELECT * FROM delivered_persons
