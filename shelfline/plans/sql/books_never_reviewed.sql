select id, title, author from books where not exists (from reviews where book_id = books.id)
