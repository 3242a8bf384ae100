SELECT feed, file_name, line_no, problem, column_name, line_text
FROM ${parsed_lines}
WHERE problem IS NOT NULL
