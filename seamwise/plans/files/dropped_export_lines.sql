-- uses: body_lines
SELECT file_id, line_no, date_text FROM body_lines WHERE obs_date IS NULL
