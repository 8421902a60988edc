select pickup_date_id, count(*) filter (was) as rows_before,
    count(*) filter (was and load_no = 5) as removed_rows,
    count(*) filter (stays and not was) as recovered_rows,
    count(*) filter (stays) as rows_after,
    coalesce(sum(total_amount) filter (stays), 0)::decimal(20, 2) as revenue_after
from (
    select *, pickup_date_id > old_mark as was, load_no <> 5 and pickup_date_id > new_mark as stays
    from fact_rows join (
        select load_no, coalesce(max(max(pickup_date_id)) over earlier, 0) as old_mark,
            coalesce(max(max(pickup_date_id) filter (load_no <> 5)) over earlier, 0) as new_mark
        from fact_rows
        group by load_no
        window earlier as (order by load_no rows between unbounded preceding and 1 preceding)
    ) using (load_no))
where was or stays
group by pickup_date_id
