with queue as (
    select order_id, order_date, book_id, sum(quantity)::bigint as copies,
        stock - sum(copies) over (partition by book_id order by order_date, order_id) + copies as left_over
    from order_details, book_orders, books
    where order_id = book_orders.id and book_id = books.id and status = 'Pending' and quantity > 0
    group by order_id, order_date, book_id, stock
)
select * exclude (left_over), (copies - greatest(left_over, 0))::bigint as short from queue where left_over < copies
