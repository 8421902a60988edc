select * from valid_loads where load_no = 0
