select id, title, stock from books where stock <= 9
