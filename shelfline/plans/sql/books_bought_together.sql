with baskets as (select distinct order_id, book_id from order_details),
counted as (select *, count(*) over (partition by book_id) as n from baskets)
select
    a.book_id as book_a,
    b.book_id as book_b,
    count(*) as n_both,
    a.n as n_a,
    b.n as n_b,
    count(*) * (select count(distinct order_id) from baskets) / (a.n * b.n) as lift
from counted a
join counted b on a.order_id = b.order_id and a.book_id < b.book_id
group by book_a, book_b, n_a, n_b
having n_both >= 2
