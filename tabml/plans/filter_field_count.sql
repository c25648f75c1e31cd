SELECT file, line_no FROM pixel_train_lines WHERE len(string_split(regexp_replace(line, ',+$', ''), ',')) = 785
