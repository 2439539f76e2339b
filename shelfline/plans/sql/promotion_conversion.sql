with promotions as (select distinct * from book_promotions where columns(*) is not null),
sales as (select * from order_details, book_orders where order_id = book_orders.id)
select
    promotions.*,
    first(order_id order by order_date, order_id) as first_order_id,
    coalesce(sum(quantity), 0)::bigint as units,
    coalesce(sum(subtotal), 0)::bigint as revenue
from promotions
left join sales
    on sales.book_id = promotions.book_id and sales.customer_id = promotions.customer_id
    and order_date >= promotion_date and order_date < promotion_date + interval 30 day
group by all
