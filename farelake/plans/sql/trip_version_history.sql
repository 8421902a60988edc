select * from trip_versions
