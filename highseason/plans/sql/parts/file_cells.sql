-- Every download with the cells of its lines, its header and the number of needed names it lacks.
WITH split AS (
    SELECT file_id, territory, survey, is_latest,
           list_transform(list_filter(regexp_split_to_array(text, '\r?\n'), lambda line: line <> ''),
               lambda line: list_transform(regexp_extract_all(';' || line, ';("(?:[^"]|"")*"?|[^;]*)', 1),
                   lambda cell: CASE WHEN cell LIKE '"%'
                       THEN replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE cell END)) AS lines
    FROM {{file_texts}}
), headed AS (
    SELECT *, coalesce(list_transform(lines[1],
                  lambda name: trim(regexp_replace(name, '[\s\v\x{85}\p{Z}]+', ' ', 'g'))), []) AS header,
           CASE survey
               WHEN 'hotels' THEN ['Comunidades y Ciudades Autónomas', 'Provincias', 'Viajeros y pernoctaciones',
                                   'Residencia: Nivel 2']
               WHEN 'arrivals' THEN ['Comunidades autónomas', 'Tipo de dato']
               ELSE ['Comunidades autónomas', 'Tipo de dato', 'Gastos y duración media de los viajes']
           END || ['Periodo', 'Total'] AS needed
    FROM split
)
SELECT *, len(list_filter(needed, lambda name: NOT list_contains(header, name)))::INT AS missing_count FROM headed
