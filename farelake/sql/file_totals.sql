-- Per delivered file: its faults, its checksum, and whether a direct load reaches it.
select *, coalesce(not bool_or(is_faulty) over (partition by delivery order by file_name
    rows between unbounded preceding and 1 preceding), true) as is_reached
from (
    select delivery, file_name,
        count(f) as row_count,
        count(*) filter (len(f) <> 19) as malformed_rows,
        coalesce(sum(len(lost)), 0) as lost_values,
        malformed_rows + lost_values > 0 as is_faulty,
        coalesce(sum(typed.total_amount), 0) as total_amount,
        coalesce(sum(typed.trip_distance), 0) as trip_distance,
        coalesce(sum(typed.fare_amount), 0) as fare_amount
    from (select distinct delivery, file_name from trip_file_lines)
    left join typed_lines using (delivery, file_name)
    group by delivery, file_name)
