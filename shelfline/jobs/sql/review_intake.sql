with incoming as (
    select
        row_id,
        v['id']::bigint as id,
        v['customer_id']::bigint as customer_id,
        v['book_id']::bigint as book_id,
        v['rating']::int as rating,
        v['review_text'] as review_text,
        v['review_date']::date as review_date,
        if(sound, coalesce(refusal, if(orphaned, 'foreign_key', null)), 'invalid') as failed
    from {{jobs/screened_records}}
    where table_name = 'reviews'
)
select * exclude (failed), case
    when failed is not null then failed
    when exists (from reviews where (reviews.customer_id, reviews.book_id) = (incoming.customer_id, incoming.book_id))
        or id > min(id) over (partition by failed, customer_id, book_id) then 'duplicate'
    else 'accepted'
end as outcome
from incoming
