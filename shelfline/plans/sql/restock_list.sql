with demand as (
    select *, (
        select coalesce(sum(quantity), 0)::bigint
        from order_details, book_orders
        where book_id = books.id and order_id = book_orders.id and order_date >= timestamp '2025-08-01 12:00:00'
    ) as recent_units
    from books
)
select id as book_id, title, publisher, email as publisher_email, stock, recent_units, recent_units - stock as shortfall
from demand
left join publishers on name = publisher
where stock < 10 and stock < recent_units
