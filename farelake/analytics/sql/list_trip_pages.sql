select request_id, coalesce(page_limit, 50) as page_limit, coalesce(page_offset, 0) as page_offset,
    if(refusal is null,
        least(greatest(matches - coalesce(page_offset, 0), 0), coalesce(page_limit, 50)), 0)::int
        as page_count,
    refusal
from (
    select *,
        case when page_limit not between 1 and 500 then 'the limit must be between 1 and 500'
            when page_offset < 0 then 'the offset must not be negative' end as refusal,
        (select count(*) from fact_rows as trip
            where load_no = 0
            and (request.vendor_id is null or request.vendor_id = trip.vendor_id)
            and coalesce(request.payment_type_id, trip.payment_type_id) = trip.payment_type_id
            and pickup_date_id >= coalesce(pickup_date_from, pickup_date_id)
            and pickup_date_id <= coalesce(pickup_date_to, pickup_date_id)) as matches
    from page_requests as request)
