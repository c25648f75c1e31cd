SELECT l.file, l.line_no, l.line
FROM incident_lines l JOIN (SELECT file, line AS header FROM incident_lines WHERE line_no = 1) h ON l.file = h.file
WHERE l.line <> h.header
