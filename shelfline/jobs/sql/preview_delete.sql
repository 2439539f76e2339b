select * from books where stock is distinct from 0
