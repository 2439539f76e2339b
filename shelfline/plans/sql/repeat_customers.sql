select id, name, num_orders
from shop_customers, (select customer_id, count(*) as num_orders from book_orders group by all)
where customer_id = id and num_orders >= 2
