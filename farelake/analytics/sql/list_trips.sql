select request_id, (place - skipped)::int as page_position,
    (count(*) over (partition by request_id))::int as page_count, unnest(trip)
from (
    select request_id, trip, coalesce(page_offset, 0) as skipped, coalesce(page_limit, 50) as size,
        row_number() over (partition by request_id order by trip) as place
    from page_requests as request
    join (select * exclude (load_no) from fact_rows where load_no = 0) as trip
        on (request.vendor_id is null or request.vendor_id = trip.vendor_id)
        and coalesce(request.payment_type_id, trip.payment_type_id) = trip.payment_type_id
        and pickup_date_id >= coalesce(pickup_date_from, pickup_date_id)
        and pickup_date_id <= coalesce(pickup_date_to, pickup_date_id))
where size between 1 and 500 and skipped >= 0 and place - skipped between 1 and size
order by request_id, page_position
