SELECT * FROM {{hotel_of_files}}
