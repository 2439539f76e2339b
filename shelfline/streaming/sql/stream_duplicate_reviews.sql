select customer_id, book_id, id, rating, review_date, count(*) over pair - 1 as n_duplicates
from reviews
window pair as (partition by customer_id, book_id)
qualify id = min(id) over pair
