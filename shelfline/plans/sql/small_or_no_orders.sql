select * from {{plans/customer_order_reconciliation}} where id is not null
