SELECT * FROM {{international_of_files}}
