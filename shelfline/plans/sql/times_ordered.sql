select title, count(book_id) as times_ordered
from books
left join order_details on book_id = books.id
group by books.id, title
