select * exclude (amount), (sum(appended_rows) over (order by load_no))::bigint as fact_rows,
    coalesce(sum(amount) over (order by load_no), 0)::decimal(20, 2) as fact_total_amount
from (
    select load_no, mark_before, staged_rows,
        count(*) filter (pickup_date_id > mark_before) as appended_rows,
        count(*) filter (pickup_date_id <= mark_before) as skipped_rows,
        sum(total_amount) filter (pickup_date_id > mark_before) as amount
    from (
        select load_no,
            (select count(*) from all_loads where all_loads.load_no = loads.load_no) as staged_rows,
            (select coalesce(max(pickup_date_id), 0) from fact_rows
                where fact_rows.load_no < loads.load_no) as mark_before
        from (select 0 as load_no union select load_no from trip_loads) as loads)
    left join fact_rows using (load_no)
    group by all)
