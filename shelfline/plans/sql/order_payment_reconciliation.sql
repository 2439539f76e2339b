with sums as (
    select
        id as order_id,
        total_amount,
        (select coalesce(sum(subtotal), 0)::bigint from order_details where order_id = book_orders.id) as lines_total,
        (select count(*) from payments where order_id = book_orders.id) as n_payments,
        (select coalesce(sum(payment_amount), 0)::bigint from payments where order_id = book_orders.id) as paid_total
    from book_orders
)
select
    *,
    total_amount::decimal(38, 0) - paid_total as balance,
    lines_total = total_amount as lines_match,
    if(n_payments = 0, 'unpaid', ['overpaid', 'settled', 'underpaid'][sign(balance) + 2]) as payment_state
from sums
