select load_no, vendor_id, count(*) as row_count,
    count(*) filter (failed_rules <> '') as invalid_rows,
    count(*) filter (store_and_fwd_flag = 'Y') as held_rows,
    invalid_rows * 20 > row_count as alert
from all_loads
where load_no > 0
group by load_no, vendor_id
