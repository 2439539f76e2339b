with wanted as (
    select book_id, first(new_book_id order by changed_at, change_id) as new_id
    from change_requests
    where op = 'rekey_book' and new_book_id is not null and book_id in (select id from books)
    group by all
),
moves as (
    from (from wanted qualify count(*) over (partition by new_id) = 1)
    where new_id not in (select id from books) and book_id not in (select book_id from {{quality/book_blockers}})
)
select id, customer_id, rating, book_id as old_book_id, coalesce(new_id, book_id) as book_id
from reviews left join moves using (book_id)
