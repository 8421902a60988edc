select hour_of_day, count(*) as trip_count,
    (round(sum(total_amount) * 100 / count(total_amount)) / 100)::decimal(12, 2) as avg_revenue,
    round(sum(total_amount))::decimal(20, 0) as total_revenue
from valid_trips
group by all
order by hour_of_day
