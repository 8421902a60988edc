select cell_x, cell_y, min(pickup) as first_pickup, max(pickup) as last_pickup,
    count(*) as trip_count
from (
    select *, count(*) filter (starts) over (partition by cell_x, cell_y order by pickup) as spell
    from (
        select pickup_x as cell_x, pickup_y as cell_y, pickup,
            pickup > lag(pickup) over (partition by pickup_x, pickup_y order by pickup)
                + interval 600 second as starts
        from valid_loads where load_no > 0))
group by cell_x, cell_y, spell
