with owing as (
    select customer_id, order_date, balance, timestamp '2025-08-31 12:00:00' - order_date as age
    from {{plans/order_payment_reconciliation}}
    join book_orders on id = order_id
    where balance > 0 and age >= interval 0 day and coalesce(status, '') not in ('Cancelled', 'Returned')
)
select
    customer_id,
    count(*) as n_orders,
    min(order_date) as oldest_order_date,
    coalesce(sum(balance) filter (age < interval 30 day), 0) as owed_under_30,
    coalesce(sum(balance) filter (age >= interval 30 day and age < interval 90 day), 0) as owed_30_to_89,
    coalesce(sum(balance) filter (age >= interval 90 day), 0) as owed_90_or_more
from owing
group by all
