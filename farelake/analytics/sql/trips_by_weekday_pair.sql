select dayname(pickup) as pickup_day_name, dayname(dropoff) as dropoff_day_name,
    count(*) as trip_count,
    coalesce(sum(total_amount), 0)::decimal(20, 2) as revenue
from valid_trips
group by all
