select
    case grouping(publisher, sale_year, sale_month)
        when 0 then 'month' when 1 then 'year' when 3 then 'publisher' else 'all'
    end as grain,
    publisher,
    sale_year,
    sale_month,
    count(distinct order_id) as orders_count,
    sum(quantity)::bigint as units,
    sum(subtotal)::bigint as revenue
from (
    select * replace (month(order_date)::int as sale_month), year(order_date)::int as sale_year
    from {{plans/sold_books}}
)
group by rollup (publisher, sale_year, sale_month)
having count(*) > 0
