select book_id, title, edition_id, published_year, edition_info
from book_editions, books
where books.id = book_id
