with latest as (
    select order_id as id, status as new_status, changed_at
    from change_requests
    where op = 'update_order' and status is not null
    qualify row_number() over (partition by order_id order by changed_at desc, change_id desc) = 1
)
select id, customer_id, order_date, total_amount,
    coalesce(new_status, status) as status, changed_at as status_changed_at
from book_orders left join latest using (id)
