select * from {{plans/unpaid_orders}}
