select vendor_name, count(*) as trip_count,
    (round(sum(tip_amount) * 100 / count(tip_amount)) / 100)::decimal(12, 2) as avg_tip,
    (round(sum(trip_distance) * 100 / count(*)) / 100)::decimal(12, 2) as avg_distance,
    (round(sum(total_amount) * 100 / count(total_amount)) / 100)::decimal(12, 2) as avg_revenue,
    (round(10000 * sum(tip_amount) * count(total_amount)
        / nullif(sum(total_amount) * count(tip_amount), 0)) / 100)::decimal(20, 2) as tip_pct
from valid_trips join vendor_codes using (vendor_id)
group by vendor_name
order by avg_tip desc, vendor_name
