with requests as (select distinct * from change_requests where op = 'update_book')
select
    id,
    title,
    coalesce(
        last(requests.price order by changed_at, change_id) filter (requests.price is not null), books.price
    ) as price,
    (stock + coalesce(sum(stock_delta), 0))::bigint as stock,
    count(change_id) as n_requests
from books left join requests on book_id = id
group by id, title, books.price, stock
