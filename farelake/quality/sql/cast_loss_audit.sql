select *, max(lost_count) over (partition by source_file) = 0 as file_passes
from (
    select source_file, column_name, count(*) as row_count,
        count(*) filter (coalesce(trim(text, ' '), '') = '') as blank_count,
        count(*) filter (list_contains(lost, column_name)) as lost_count
    from (
        select source_file, lost, unnest(f) as text,
            unnest(map_keys(typed::map(varchar, varchar))) as column_name
        from typed_raw)
    where column_name <> 'store_and_fwd_flag'
    group by all)
