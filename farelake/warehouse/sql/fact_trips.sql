select * exclude (load_no) from fact_rows where load_no = 0
