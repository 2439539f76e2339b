with rated as (
    select book_id, trunc(sum(rating) / count(*))::int as average_rating, count(*) as review_count
    from reviews
    group by book_id
)
select book_id, title, average_rating, review_count
from rated, books
where books.id = book_id and review_count >= 4
