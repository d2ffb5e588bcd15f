SELECT * FROM build_daily_table
