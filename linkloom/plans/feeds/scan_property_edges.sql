-- uses: delivered_contacts
SELECT * FROM delivered_contacts
