select name, email
from shop_customers
where (select max(total_amount) from book_orders where customer_id = shop_customers.id) > 100
