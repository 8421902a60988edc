select * from fact_rows where load_no > 0
