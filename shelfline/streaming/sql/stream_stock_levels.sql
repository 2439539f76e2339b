with totals as (
    select *, (select coalesce(sum(quantity), 0)::bigint from order_details where book_id = books.id) as units_ordered
    from books
)
select id as book_id, units_ordered, stock - units_ordered as stock, (stock - units_ordered < 10) is true as low_stock
from totals
