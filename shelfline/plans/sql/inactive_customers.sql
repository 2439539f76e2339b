select id, name, (select max(order_date) from book_orders where customer_id = shop_customers.id) as last_order_date
from shop_customers
where id not in (select customer_id from book_orders where order_date >= timestamp '2025-02-28 12:00:00')
