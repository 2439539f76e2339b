select title, author, price from books where genre = 'Dystopian'
union all
select title, author, price from books where genre is distinct from 'Dystopian' and price < 15 and stock > 5
