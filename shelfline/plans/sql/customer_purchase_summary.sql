with charges as (
    select customer_id, payment_amount from book_orders left join payments on order_id = book_orders.id
)
select
    id as customer_id,
    name,
    (select count(*) from charges where charges.customer_id = id) as total_orders,
    (select sum(payment_amount)::bigint from charges where charges.customer_id = id) as total_spent
from shop_customers
