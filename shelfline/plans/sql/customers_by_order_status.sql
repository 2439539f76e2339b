select customer_id as id, name, email, order_date, status
from book_orders, shop_customers
where customer_id = shop_customers.id and status = 'Delivered'
