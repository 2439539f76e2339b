select book_orders.id as order_id, customer_id, name as customer_name, order_date, total_amount, status
from book_orders, shop_customers
where customer_id = shop_customers.id and order_date >= timestamp '2025-08-01 12:00:00'
