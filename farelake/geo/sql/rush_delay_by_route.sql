select pickup_x, pickup_y, dropoff_x, dropoff_y,
    count(*) filter (is_rush_hour) as rush_trips,
    count(*) filter (not is_rush_hour) as other_trips,
    sum(seconds) filter (is_rush_hour) / (60 * rush_trips) as rush_minutes,
    sum(seconds) filter (not is_rush_hour) / (60 * other_trips) as other_minutes,
    rush_minutes / other_minutes as slowdown
from valid_trips
where seconds < 180 * 60
group by pickup_x, pickup_y, dropoff_x, dropoff_y
having rush_trips > 0 and other_trips > 0
