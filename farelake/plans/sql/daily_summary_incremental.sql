select pickup_date, payment_type, count(*) as trip_count,
    coalesce(sum(total_amount), 0)::decimal(20, 2) as revenue,
    (round(sum(tip_amount) * 100 / count(tip_amount)) / 100)::decimal(12, 2) as avg_tip,
    max(fare_amount) as max_fare, max(load_no) as last_load_no
from valid_loads
group by all
