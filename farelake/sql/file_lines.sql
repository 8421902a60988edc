-- Every delivered line with its fields as the list f.
select *,
    not is_first and trim(line_text, ' ') <> '' as is_data,
    arg_min(list_transform(f, lambda x: coalesce(lower(x), '')), line_no) over whole_file = (
        select list(column_name)[2:] from (describe raw_trips)) as header_ok
from (
    select *, list_transform(
        regexp_extract_all(',' || if(is_first, ltrim(line_text, chr(65279)), line_text),
            ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda x: nullif(if(x like '"%',
            replace(regexp_replace(x, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), x), '')) as f
    from (
        select *, line_no = min(line_no) over (partition by delivery, file_name) as is_first
        from trip_file_lines))
window whole_file as (partition by delivery, file_name)
