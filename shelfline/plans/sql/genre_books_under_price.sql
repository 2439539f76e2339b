select title, price from books where genre = 'Romance' and price < 20
