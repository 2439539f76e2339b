select title, price
from books
where exists (from books peer where peer.genre = 'Romance' and peer.price < books.price)
