select *, trip_distance / straight_miles as detour_ratio,
    if(detour_ratio > 2.5, 'detour', 'too_short') as finding
from (
    select vendor_id, tpep_pickup_datetime, columns('itude$'), trip_distance,
        2 * 3958.8 * asin(sqrt(sin(radians(dropoff_latitude - pickup_latitude) / 2) ** 2
            + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
            * sin(radians(dropoff_longitude - pickup_longitude) / 2) ** 2)) as straight_miles
    from valid_trips)
where straight_miles >= 0.5 and detour_ratio not between 0.9 and 2.5
