select strftime(full_date, '%Y%m%d')::int as date_id, full_date,
    isodow(full_date)::smallint as day_of_week, isodow(full_date) > 5 as is_weekend,
    min(load_no) as added_by_load
from (
    select load_no, unnest(generate_series(first_day, last_day, interval 1 day))::date as full_date
    from (
        select load_no, min(min(day)) over (order by load_no) as first_day,
            max(max(day)) over (order by load_no) as last_day
        from (
            select load_no, unnest([tpep_pickup_datetime, tpep_dropoff_datetime])::date as day
            from all_loads)
        group by load_no))
group by full_date
