from books
where stock is distinct from 0
    or id in (select book_id from {{quality/book_blockers}})
    or id in (select book_id from reviews) and 3 not in (select id from books where stock is distinct from 0)
