select delivery, file_name, line_no,
    case when not header_ok then 'bad_header' when len(f) < 19 then 'short_row'
        when len(f) > 19 then 'long_row' when len(lost) > 0 then 'cast_loss' end as reason,
    if(reason = 'cast_loss', array_to_string(lost, ','), null) as lost_columns,
    line_text
from typed_lines
where reason is not null
