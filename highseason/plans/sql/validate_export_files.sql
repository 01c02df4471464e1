SELECT file_id,
       list_transform(file.header,
           lambda name: CASE name WHEN 'Total' THEN 'value' WHEN 'Periodo' THEN 'period' ELSE name END) AS header,
       missing_count, missing_count = 0 AS accepted, len(lines[2:]) AS data_lines,
       len(list_filter(lines[2:], lambda cells: len(cells) < len(file.header))) AS short_lines,
       len(list_filter(lines[2:], lambda cells: len(cells) > len(file.header))) AS long_lines, is_latest
FROM {{file_cells}} AS file
