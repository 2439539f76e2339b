select id as book_id, * exclude (id, isbn, publisher) from books
