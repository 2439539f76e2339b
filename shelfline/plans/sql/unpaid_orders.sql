select id as order_id, customer_id, order_date, total_amount, status
from book_orders
where id not in (select payments.order_id from payments)
