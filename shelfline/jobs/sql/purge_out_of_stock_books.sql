with judged as (
    select id, title, stock, case
        when stock is distinct from 0 then 'kept'
        when id in {{jobs/deletable_books}} then 'deleted'
        else 'blocked'
    end as outcome
    from books
)
select *, (select count(*) from reviews where book_id = judged.id and outcome = 'deleted') as reviews_moved
from judged
