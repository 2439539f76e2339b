with lines as (
    select order_id, subtotal, false as is_new from order_details
    union all
    select v['order_id']::bigint, v['subtotal']::int, true
    from {{jobs/screened_records}}
    where table_name = 'order_details' and refusal is null
)
select order_date::date as sale_date, count(distinct order_id) as orders_count,
    sum(subtotal)::bigint as total_sales, bool_or(is_new) as refreshed
from lines join book_orders on order_id = id
group by all
