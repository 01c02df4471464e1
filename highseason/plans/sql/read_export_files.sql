WITH raw AS {{file_rows}}
SELECT file_id, line_no, survey, label AS region_label, province AS province_label, kind AS data_type,
       metric_name AS metric, market AS residence, periodo AS period_text, period_start, value
FROM {{trimmed_cells}}
