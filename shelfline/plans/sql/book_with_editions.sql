select id as book_id, title, (select count(*) from book_editions where book_id = books.id) as edition_count
from books
where id in (select book_id from book_editions)
