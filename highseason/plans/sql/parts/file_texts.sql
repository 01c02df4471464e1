-- Every download with its decoded text.
SELECT *, CASE WHEN utf8 IS NOT NULL THEN regexp_replace(utf8, '^\x{FEFF}', '')
               ELSE array_to_string(list_transform(regexp_extract_all(hex(content), '..'),
                                                   lambda byte: chr(('0x' || byte)::INT)), '') END AS text,
       row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1 AS is_latest
FROM (SELECT *, try(decode(content)) AS utf8 FROM export_files)
