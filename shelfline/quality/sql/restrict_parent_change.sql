select change_id, op, book_id, child_table, count(*) as n_rows
from (select distinct * from change_requests)
join {{quality/book_blockers}} using (book_id)
where op in ('delete_book', 'rekey_book') and book_id in (select id from books)
group by all
