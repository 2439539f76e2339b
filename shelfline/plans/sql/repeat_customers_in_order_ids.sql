select id, name, email, num_orders
from {{plans/repeat_customers}}
join shop_customers using (id, name)
semi join book_orders using (id)
