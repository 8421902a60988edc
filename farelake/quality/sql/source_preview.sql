select delivery, file_name,
    count(*) over (partition by delivery, file_name) as line_count,
    (row_number() over (partition by delivery, file_name order by line_no) - 1)::int as row_no,
    line_text
from trip_file_lines
qualify row_no <= 5
