select pickup_date, trip_count, revenue,
    (sum(revenue) over (order by pickup_date rows 6 preceding))::decimal(20, 2) as revenue_7d,
    (sum(revenue) over (partition by last_day(pickup_date) order by pickup_date))::decimal(20, 2)
        as revenue_month_to_date,
    trip_count / nullif(lag(trip_count, 7) over (order by pickup_date), 0) as trips_week_ratio
from (
    select pickup_date, count(pickup) as trip_count,
        coalesce(sum(total_amount), 0)::decimal(20, 2) as revenue
    from (
        select unnest(generate_series(min(pickup_date), max(pickup_date), interval 1 day))::date
            as pickup_date
        from valid_trips)
    left join valid_trips using (pickup_date)
    group by pickup_date)
