SELECT file, line_no, replace(replace(replace(replace(replace(replace(replace(line, 'Monday', '__DOW__'), 'Tuesday', '__DOW__'), 'Wednesday', '__DOW__'), 'Thursday', '__DOW__'), 'Friday', '__DOW__'), 'Saturday', '__DOW__'), 'Sunday', '__DOW__') AS replaced
FROM incident_lines
