select load_no, count(*) as row_count,
    count(*) filter (class = 'unkeyed') as unkeyed_rows,
    count(*) filter (class = 'resent') as resent_rows,
    count(*) filter (class = 'changed') as changed_rows,
    count(*) filter (class = 'new') as new_rows
from (
    select load_no,
        case when not is_keyed then 'unkeyed'
            when min(load_no) over (partition by record) < load_no then 'resent'
            when min(load_no) over (partition by trip) < load_no then 'changed'
            else 'new' end as class
    from all_loads)
where load_no > 0
group by load_no
