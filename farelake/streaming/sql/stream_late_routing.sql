select pickup_date, count(*) filter (not is_late) as on_time_trips,
    count(*) filter (is_late) as late_trips,
    coalesce(sum(total_amount) filter (not is_late), 0)::decimal(20, 2) as on_time_revenue,
    coalesce(sum(total_amount) filter (is_late), 0)::decimal(20, 2) as late_revenue
from (
    select *, (pickup + interval 24 hour < (
        select max(pickup) from valid_loads as earlier
        where earlier.load_no > 0 and earlier.load_no < valid_loads.load_no)) is true as is_late
    from valid_loads where load_no > 0)
group by pickup_date
