SELECT * FROM csv_monthly_view
