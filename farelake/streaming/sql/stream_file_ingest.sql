select delivery, file_name, count(*) filter (is_good) as staged_rows,
    count(*) filter (not is_good) as quarantined_rows,
    coalesce(sum(typed.total_amount) filter (is_good), 0)::decimal(20, 2) as sum_total_amount
from (select *, len(f) = 19 and len(lost) = 0 as is_good from typed_lines)
group by all
