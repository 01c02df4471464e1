-- The good lines of all accepted downloads as export rows.
WITH lines AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS cells, generate_subscripts(lines, 1) AS line_no
    FROM {{file_cells}} WHERE missing_count = 0
), picked AS (
    SELECT *, list_transform(needed, lambda name: nullif(cells[list_position(header, name)], '')) AS cell
    FROM lines WHERE line_no > 1 AND len(cells) <= len(header)
)
SELECT file_id, line_no, territory, survey, is_latest, cell[1] AS region_label,
       CASE survey WHEN 'hotels' THEN cell[2] END AS province_label,
       CASE WHEN survey <> 'hotels' THEN cell[2] END AS data_type,
       CASE WHEN survey <> 'arrivals' THEN cell[3] END AS metric,
       CASE survey WHEN 'hotels' THEN cell[4] END AS residence,
       cell[-2] AS periodo, cell[-1] AS total
FROM picked
