select grouping(vendor, payment, rate, kind)::int as rolled_up,
    coalesce(vendor, '(all)') as vendor_name, coalesce(payment, '(all)') as payment_name,
    coalesce(rate, '(all)') as rate_name, coalesce(kind, '(all)') as day_type,
    count(*) as trip_count,
    coalesce(sum(total_amount), 0)::decimal(20, 2) as revenue,
    coalesce(sum(tip_amount), 0)::decimal(20, 2) as tips,
    count(distinct pickup_date) as active_days
from (
    select coalesce(vendor_name, '(unlisted)') as vendor, payment_name as payment,
        rate_name as rate, if(day_of_week > 5, 'weekend', 'weekday') as kind,
        total_amount, tip_amount, pickup_date
    from valid_trips
    left join vendor_codes using (vendor_id)
    join payment_codes on payment_type = payment_type_id
    join rate_codes using (rate_code_id))
group by cube (vendor, payment, rate, kind)
having count(*) > 0
