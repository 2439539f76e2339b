with times (as_of) as (
    values (timestamp '2025-08-31 12:00:00'), (timestamp '2025-09-15 18:30:00'), (timestamp '2025-10-31 06:00:00')
),
latest as (
    select id, (select max(order_date) from book_orders where customer_id = shop_customers.id) as order_date
    from shop_customers
)
select as_of, 'recent_orders' as view_name, id, order_date
from times, book_orders
where customer_id in (select id from shop_customers) and order_date >= as_of - interval 30 days
union all
select as_of, 'inactive_customers', id, order_date
from times, latest
where order_date is null or order_date < as_of - interval 6 months
