with incoming as (select * exclude (outcome) from {{jobs/review_intake}} where outcome <> 'invalid')
select *, row_number() over (partition by customer_id, book_id order by id, row_id) = 1 and not exists (
    from reviews where (reviews.customer_id, reviews.book_id) = (incoming.customer_id, incoming.book_id)
) as accepted
from incoming
