-- Each slope is that of the fare on what the other variable leaves unexplained of it.
with timed as (
    select rate_code_id, trip_distance::double as miles, seconds / 60 as minutes,
        fare_amount::double as fare
    from valid_trips where seconds < 180 * 60),
unexplained as (
    select *, miles - minutes * regr_slope(miles, minutes) over tariff as own_miles,
        minutes - miles * regr_slope(minutes, miles) over tariff as own_minutes,
        abs(corr(miles, minutes) over tariff) < 1 - 1e-12 as is_unique
    from timed window tariff as (partition by rate_code_id)),
slopes as (
    select *, if(is_unique, regr_slope(fare, own_miles) over tariff, null) as a,
        if(is_unique, regr_slope(fare, own_minutes) over tariff, null) as b
    from unexplained window tariff as (partition by rate_code_id))
select rate_code_id, count(*) as trip_count,
    round(avg(fare - a * miles - b * minutes), 4) as base_fare,
    round(max(a), 4) as per_mile, round(max(b), 4) as per_minute,
    round(stddev_pop(fare - a * miles - b * minutes), 4) as rmse
from slopes
group by rate_code_id
having count(*) >= 30
