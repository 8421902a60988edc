select
    case when hour_of_day < 5 or hour_of_day >= 22 then 'Đêm khuya'
        when hour_of_day < 9 then 'Sáng sớm' when hour_of_day < 12 then 'Sáng'
        when hour_of_day < 14 then 'Trưa' when hour_of_day < 18 then 'Chiều'
        else 'Tối' end as time_period,
    count(*) as trip_count,
    (round(sum(total_amount) * 100 / count(total_amount)) / 100)::decimal(12, 2) as avg_revenue,
    (round(sum(tip_amount) * 100 / count(tip_amount)) / 100)::decimal(12, 2) as avg_tip,
    (round(sum(trip_distance) * 100 / count(*)) / 100)::decimal(12, 2) as avg_distance
from valid_trips
group by all
order by trip_count desc, time_period
