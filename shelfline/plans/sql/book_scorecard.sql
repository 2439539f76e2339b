select
    id as book_id,
    title,
    (select count(*) from order_details where book_id = books.id) as n_lines,
    (select coalesce(sum(quantity), 0)::bigint from order_details where book_id = books.id) as units_sold,
    (select coalesce(sum(subtotal), 0)::bigint from order_details where book_id = books.id) as revenue,
    (select count(*) from reviews where book_id = books.id) as n_reviews,
    (select avg(rating) from reviews where book_id = books.id) as mean_rating,
    (select count(*) from book_editions where book_id = books.id) as n_editions,
    (select count(*) from book_promotions where book_id = books.id) as n_promotions,
    coalesce(stock < 10, false) as low_stock
from books
