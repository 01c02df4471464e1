-- The stored international rows with their date attributes.
SELECT * FROM stored_international JOIN {{months}} USING (date_key)
