SELECT line_id, file_name, line_no, reason, line_text
FROM ${steps/split_lines} WHERE reason IS NOT NULL
