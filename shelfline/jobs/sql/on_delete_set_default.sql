with deleted as (
    select book_id from change_requests where op = 'delete_book' and book_id in {{jobs/deletable_books}}
)
select id, customer_id, rating, book_id as old_book_id, if(book_id in (from deleted), 3, book_id) as book_id
from reviews
