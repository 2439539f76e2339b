select id, book_id, rating, case
    when length(rtrim(review_text, ' ')) > 50 then 'length'
    when rating not between 0 and 10 then 'check'
    when book_id not in (select id from books) then 'foreign_key'
    else 'migrated'
end as outcome
from reviews
