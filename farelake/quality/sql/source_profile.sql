select source_file, column_name, count(*) as row_count, count(*) - count(text) as blank_count,
    case when count(text) = 0 then 'empty'
        when bool_and(regexp_full_match(text, '[+-]?[0-9]+')) then 'integer'
        when bool_and(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
            then 'decimal'
        when bool_and(
            coalesce(strftime(try_cast(text as timestamp), '%Y-%m-%d %H:%M:%S'), '') = text)
            then 'timestamp'
        else 'string' end as inferred_type,
    count(distinct text) as distinct_values, coalesce(max(length(text)), 0)::int as max_length
from (
    select *, nullif(trim(value, ' '), '') as text
    from raw_trips
    unpivot include nulls (value for column_name in (columns(* exclude (source_file)))))
group by source_file, column_name
