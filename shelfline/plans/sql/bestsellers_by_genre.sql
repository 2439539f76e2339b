select
    sale_month,
    genre,
    (row_number() over (partition by sale_month, genre order by sum(quantity) desc, book_id))::int as sales_rank,
    book_id,
    title,
    sum(quantity)::bigint as units
from {{plans/sold_books}}
group by sale_month, genre, book_id, title
qualify sales_rank <= 10
