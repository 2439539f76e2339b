with candidates as materialized (from {{jobs/screened_records}} where refusal is null),
known_orders as (
    select id from book_orders
    union all
    select v['id']::bigint from candidates where table_name = 'book_orders' and not orphaned
),
lines as (
    select v['book_id']::bigint as id, v['quantity']::int as quantity
    from candidates
    where table_name = 'order_details' and v['order_id']::bigint in (from known_orders)
)
select id as book_id, stock as old_stock, coalesce(sum(quantity), 0)::bigint as units_ordered,
    stock - units_ordered as new_stock, coalesce(new_stock < 0, false) as oversold
from books left join lines using (id)
group by id, stock
