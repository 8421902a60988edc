with marked as (
    select *, (select max(pickup_date) from valid_loads as earlier
        where earlier.load_no < valid_loads.load_no) as mark
    from valid_loads)
select load_no, pickup_date, (mark - pickup_date)::int as days_behind, count(*) as skipped_rows,
    count(*) filter (is_missing) as missing_rows,
    coalesce(sum(total_amount) filter (is_missing), 0)::decimal(20, 2) as missing_revenue
from (
    select *, bool_and((pickup_date <= mark) is true) over (partition by record) as is_missing
    from marked)
where pickup_date <= mark
group by all
