SELECT file_id, CASE WHEN utf8 IS NULL THEN 'ISO-8859-1' ELSE 'UTF-8' END AS encoding,
       utf8 IS NOT NULL AND starts_with(hex(content), 'EFBBBF') AS has_bom, octet_length(content) AS byte_count,
       length(text) AS char_count, len(regexp_extract_all(text, '[^\x00-\x7F]')) AS non_ascii_count
FROM {{file_texts}}
