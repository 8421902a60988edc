with sides as (
    select date_trunc('month', pickup) + to_months(ahead) as month, ahead = 0 as is_now,
        pickup_x as cell_x, pickup_y as cell_y, rate_code_id, (total_amount * 100)::hugeint as cents
    from valid_trips, (values (0), (1)) as shifts(ahead)
    where total_amount is not null),
segments as (
    select month, cell_x, cell_y, rate_code_id,
        count(*) filter (not is_now) as trips_before, count(*) filter (is_now) as trips_now,
        sum(if(is_now, 0, cents)) as earlier, sum(if(is_now, cents, 0)) as later
    from sides
    group by all),
effects as (
    select *, earlier * (n1 - n0) as scaled, later * trips_before - earlier * trips_now as repriced,
        sign(scaled) * ((2 * abs(scaled) + n0) // (2 * n0)) as volume,
        coalesce(sign(repriced)
            * ((2 * abs(repriced) + trips_before) // nullif(2 * trips_before, 0)), 0) as price
    from (
        select *, sum(trips_before) over (partition by month) as n0,
            sum(trips_now) over (partition by month) as n1
        from segments)
    where n0 > 0 and n1 > 0)
select strftime(month, '%Y%m')::int as pickup_month, cell_x, cell_y, rate_code_id,
    trips_before, trips_now,
    earlier::bigint * 0.01 as revenue_before, later::bigint * 0.01 as revenue_now,
    volume::bigint * 0.01 as volume_effect,
    (later - earlier - volume - price)::bigint * 0.01 as mix_effect,
    price::bigint * 0.01 as price_effect
from effects
