select day_of_week, dayname(pickup) as day_name, day_of_week > 5 as is_weekend,
    count(*) as trip_count,
    (round(sum(total_amount) * 100 / count(total_amount)) / 100)::decimal(12, 2) as avg_revenue,
    (round(sum(tip_amount) * 100 / count(tip_amount)) / 100)::decimal(12, 2) as avg_tip
from valid_trips
group by all
order by day_of_week
