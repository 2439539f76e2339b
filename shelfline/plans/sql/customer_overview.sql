with facts as (
    select
        buyer.id as customer_id,
        name,
        preferred_genre,
        loyalty_points,
        (select count(*) from book_orders where customer_id = buyer.id) as n_orders,
        (select count(*) from {{plans/unpaid_orders}} where customer_id = buyer.id) as n_unpaid_orders,
        (
            select coalesce(sum(payment_amount), 0)::bigint
            from payments, book_orders
            where order_id = book_orders.id and customer_id = buyer.id
        ) as total_paid,
        (select count(*) from reviews where customer_id = buyer.id) as n_reviews,
        (select max(order_date) from book_orders where customer_id = buyer.id) as last_order_date
    from shop_customers buyer
    left join customer_profiles profile on profile.customer_id = buyer.id
)
select *, (last_order_date >= timestamp '2025-02-28 12:00:00') is not true as inactive from facts
