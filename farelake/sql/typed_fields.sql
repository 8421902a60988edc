-- Over a list f of 19 texts: the typed values, and the names of those lost.
    list_transform(f, lambda x:
        if(regexp_full_match(x, ' *[+-]?[0-9]+ *'), try_cast(x as bigint), null)) as whole,
    list_transform(f, lambda x:
        if(regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
            try_cast(x as decimal(38, 25)), null)) as number,
    list_transform(number, lambda x: try_cast(round(x, 2) as decimal(10, 2))) as amount,
    list_transform(number, lambda x: try_cast(round(x, 7) as decimal(11, 7))) as degree,
    list_transform(f, lambda x: if(strftime(try_cast(x as timestamp), '%Y-%m-%d %H:%M:%S') = x,
        try_cast(x as timestamp), null)) as clock,
    {
        vendor_id: whole[1], tpep_pickup_datetime: clock[2], tpep_dropoff_datetime: clock[3],
        passenger_count: try_cast(whole[4] as int), trip_distance: amount[5],
        pickup_longitude: degree[6], pickup_latitude: degree[7], rate_code_id: whole[8],
        store_and_fwd_flag: trim(f[9], ' '), dropoff_longitude: degree[10],
        dropoff_latitude: degree[11], payment_type: whole[12], fare_amount: amount[13],
        extra: amount[14], mta_tax: amount[15], tip_amount: amount[16], tolls_amount: amount[17],
        improvement_surcharge: amount[18], total_amount: amount[19]
    } as typed,
    list_transform(
        list_filter(list_zip(f, map_entries(typed::map(varchar, varchar))),
            lambda pair: trim(pair[1], ' ') <> '' and pair[2].value is null),
        lambda pair: pair[2].key) as lost
