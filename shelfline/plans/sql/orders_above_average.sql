with millionths as (
    select *, sum(total_amount::hugeint * 1000000) over () // count(*) over () as mean from book_orders
)
select customer_id, status, total_amount, (mean::decimal(30, 0) * 0.000001)::decimal(38, 6) as average
from millionths
where total_amount > average
