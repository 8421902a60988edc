select is_rush_hour, count(*) as trip_count,
    (round(sum(trip_distance) * 100 / count(*)) / 100)::decimal(12, 2) as avg_distance,
    (round(sum(seconds) * 100 / (60 * count(*))) / 100)::decimal(12, 2) as avg_minutes,
    (round(sum(trip_distance) * 60000 / sum(seconds)) / 1000)::decimal(18, 3) as avg_speed_per_min,
    (round(sum(total_amount) * 100 / count(total_amount)) / 100)::decimal(12, 2) as avg_revenue
from valid_trips
where seconds < 180 * 60
group by all
order by is_rush_hour desc
