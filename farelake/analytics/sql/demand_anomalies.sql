select *, if(trip_count > expected, 'high', 'low') as direction
from (
    select *, quantile_disc(trip_count, 0.5)
        over (partition by isodow(hour_start), hour(hour_start)) as expected
    from (
        select hour_start, count(pickup) as trip_count
        from (
            select unnest(range(month, month + interval 1 month, interval 1 hour)) as hour_start
            from (
                select date_trunc('month', pickup)::timestamp as month from valid_trips
                group by 1 having count(*) * 100 >= (select count(*) from valid_trips)))
        left join valid_trips on date_trunc('hour', pickup) = hour_start
        group by all))
where (trip_count - expected) ** 2 > 9 * (expected + 1)
