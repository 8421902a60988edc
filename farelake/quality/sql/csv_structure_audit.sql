select delivery, file_name, header_ok, count(*) as line_count,
    count(*) filter (not is_data) - 1 as blank_lines,
    count(*) filter (is_data and len(f) = 19) as good_rows,
    count(*) filter (is_data and len(f) < 19) as short_rows,
    count(*) filter (is_data and len(f) > 19) as long_rows,
    min(line_no) filter (is_data and len(f) <> 19) as first_bad_line
from file_lines
group by all
