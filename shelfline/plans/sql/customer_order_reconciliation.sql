select shop_customers.id, name, email, order_date, total_amount
from book_orders
full join shop_customers on customer_id = shop_customers.id
where (total_amount < 20) is not false
