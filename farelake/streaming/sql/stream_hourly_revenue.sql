select date_trunc('hour', pickup) as hour_start, payment_name, count(*) as trip_count,
    coalesce(sum(total_amount), 0)::decimal(20, 2) as revenue,
    coalesce(sum(tip_amount), 0)::decimal(20, 2) as tips
from valid_trips join payment_codes on payment_type = payment_type_id
group by all
