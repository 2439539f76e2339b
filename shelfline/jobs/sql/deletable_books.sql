select id from books
where id <> 3
    and id not in (select book_id from {{quality/book_blockers}})
    and (3 in (select id from books) or id not in (select book_id from reviews))
