select * exclude (load_no) from trip_loads except select * from staged_trips
