select * from (values
    ('dim_vendor', 'table', (select count(*) from vendor_codes), 2, 0),
    ('dim_payment_type', 'table', (select count(*) from payment_codes), 2, 0),
    ('dim_rate_code', 'table', (select count(*) from rate_codes), 2, 0),
    ('stg_trips', 'view', (select count(*) from staged_trips), 0, 0),
    ('keyed_trips', 'view', (select count(*) from staged_trips), 0, 0),
    ('dim_date', 'table', (select count(*) from staged_days), 3, 0),
    ('dim_time', 'table', 1440, 2, 0),
    ('fact_trips', 'table', (select count(*) from valid_trips), 19,
        (select count(distinct vendor_id is null)::int
            from valid_trips anti join vendor_codes using (vendor_id)))
) as relations (relation_name, kind, row_count, tests_run, tests_failed)
