with marked as (
    select book_id, rating, exists (
        from order_details line, book_orders
        where order_id = book_orders.id and line.book_id = reviews.book_id
            and book_orders.customer_id = reviews.customer_id
    ) as bought
    from reviews
    where rating between 0 and 10
)
select
    book_id,
    count(*) filter (bought) as n_verified,
    avg(rating) filter (bought) as verified_mean,
    count(*) filter (not bought) as n_unverified,
    avg(rating) filter (not bought) as unverified_mean
from marked
group by all
