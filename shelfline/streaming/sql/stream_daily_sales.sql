select * from {{plans/daily_sales_summary}}
