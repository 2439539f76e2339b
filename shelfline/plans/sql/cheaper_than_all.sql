select title
from books
where not exists (from books peer where peer.genre = 'Fiction' and peer.price <= books.price)
