-- The drill, worked out from the stored tables. By the end of its fifth step the cancelled orders are always gone.
with cancelled as (
    select
        customer_id in (select id from shop_customers) as restorable,
        (select count(*) from order_details where order_id = book_orders.id) as n_lines,
        (select count(*) from payments where order_id = book_orders.id) as n_payments
    from book_orders
    where status = 'Cancelled'
),
counts as (
    select
        count(*) as orders,
        count(*) filter (n_lines + n_payments > 0) as held,
        count(*) filter (restorable) as restored,
        coalesce(sum(n_lines), 0)::bigint as lines,
        coalesce(sum(n_payments), 0)::bigint as paid,
        (select count(*) from book_orders) - orders as others,
        (select count(*) from books where stock = 0) as sold_out,
        (select count(*) from {{jobs/delete_where}} where stock = 0) as protected
    from cancelled
)
select seq, table_name, n_rows, n_offending, n_offending = 0 as committed, n_after
from counts, lateral (values
    (1, 'books', sold_out, protected, (select count(*) from books) - if(protected = 0, sold_out, 0)),
    (2, 'book_orders', orders, held, others + if(held = 0, 0, orders)),
    (3, 'order_details', lines, 0, (select count(*) from order_details) - lines),
    (4, 'payments', paid, 0, (select count(*) from payments) - paid),
    (5, 'book_orders', if(held = 0, 0, orders), 0, others),
    (6, 'book_orders', orders, orders - restored, others + if(restored = orders, orders, 0)),
    (7, 'book_orders', restored, if(restored = orders, restored, 0), others + restored),
    (8, 'book_orders', restored, restored, others + restored)
) as steps (seq, table_name, n_rows, n_offending, n_after)
