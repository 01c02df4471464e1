-- The stored hotel rows with their date attributes.
SELECT * FROM stored_hotel JOIN {{months}} USING (date_key)
