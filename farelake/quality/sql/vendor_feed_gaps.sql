with pickups as (
    select vendor_id, tpep_pickup_datetime as pickup
    from staged_trips semi join vendor_codes using (vendor_id))
select *, (
    select count(*) from pickups
    where pickups.vendor_id <> gaps.vendor_id and pickup > gap_start and pickup < gap_end
) as other_vendor_trips
from (
    select vendor_id, lag(pickup) over (partition by vendor_id order by pickup) as gap_start,
        pickup as gap_end, date_diff('second', gap_start, gap_end) as gap_seconds
    from pickups) as gaps
where gap_seconds > 3600
