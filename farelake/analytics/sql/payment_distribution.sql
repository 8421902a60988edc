select payment_name, count(*) as trip_count,
    (round(count(*) * 10000 / (select count(*) from valid_trips)) / 100)::decimal(5, 2)
        as pct_of_trips,
    (round(sum(total_amount) * 100 / count(total_amount)) / 100)::decimal(12, 2) as avg_revenue,
    (round(sum(tip_amount) * 100 / count(tip_amount)) / 100)::decimal(12, 2) as avg_tip
from valid_trips join payment_codes on payment_type = payment_type_id
group by payment_name
order by trip_count desc, payment_name
