select hour_of_day, n[1] as monday, n[2] as tuesday, n[3] as wednesday, n[4] as thursday,
    n[5] as friday, n[6] as saturday, n[7] as sunday,
    if(list_max(n) > 0, list_position(n, list_max(n)), null)::smallint as busiest_day
from (
    select hour_of_day, list(trips order by day_of_week) as n
    from (
        select hour_of_day, day_of_week, count(pickup) as trips
        from (select (range % 24)::smallint as hour_of_day, range // 24 + 1 as day_of_week
            from range(168))
        left join valid_trips using (hour_of_day, day_of_week)
        group by all)
    group by all)
order by hour_of_day
