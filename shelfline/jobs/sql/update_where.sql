select * replace (stock - (id = 1)::int as stock) from books
