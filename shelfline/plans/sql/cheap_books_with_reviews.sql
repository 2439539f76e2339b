select cheap.id, title, price, rating, review_text
from (from books where price < 25) cheap
left join reviews on book_id = cheap.id
