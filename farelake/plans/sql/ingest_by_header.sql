select delivery, file_name, layout,
    nullif(array_to_string(list_filter(declared, lambda name: name not in names), ','), '')
        as missing_columns,
    count(*) filter (loads) as loaded_rows,
    count(*) filter (is_data and not loads) as quarantined_rows,
    coalesce(sum(typed.tip_amount) filter (loads), 0)::decimal(20, 2) as sum_tip_amount,
    coalesce(sum(typed.tolls_amount) filter (loads), 0)::decimal(20, 2) as sum_tolls_amount,
    coalesce(sum(typed.total_amount) filter (loads), 0)::decimal(20, 2) as sum_total_amount
from (
    select *, list_filter(names, lambda name: name in declared) as known,
        case when names = declared then 'standard'
            when len(known) = 0 or list_unique(known) < len(known) then 'unusable'
            else 'adapted' end as layout,
        is_data and layout <> 'unusable' and width = len(names) and len(lost) = 0 as loads
    from typed_by_header)
group by all
