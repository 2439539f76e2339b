select order_date::date as sale_date, count(distinct order_id) as orders_count, sum(subtotal)::bigint as total_sales
from order_details, book_orders
where order_id = book_orders.id
group by all
