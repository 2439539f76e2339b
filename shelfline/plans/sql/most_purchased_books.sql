select id, title, (select sum(quantity)::bigint from order_details where book_id = books.id) as total_sold
from books
where id in (select book_id from order_details)
