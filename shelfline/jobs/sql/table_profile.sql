with orphans (table_name, n) as (
    select 'books', count(*) from books
    where publisher not in (select name from publishers)
    union all
    select 'book_editions', count(*) from book_editions
    where book_id not in (select id from books)
    union all
    select 'customer_profiles', count(*) from customer_profiles
    where customer_id not in (select id from shop_customers)
    union all
    select 'book_orders', count(*) from book_orders
    where customer_id not in (select id from shop_customers)
    union all
    select 'order_details', count(*) from order_details
    where order_id not in (select id from book_orders)
        or book_id not in (select id from books)
    union all
    select 'payments', count(*) from payments
    where order_id not in (select id from book_orders)
        or book_id not in (select id from books)
    union all
    select 'reviews', count(*) from reviews
    where customer_id not in (select id from shop_customers)
        or book_id not in (select id from books)
    union all
    select 'book_promotions', count(*) from book_promotions
    where book_id is not null and book_id not in (select id from books)
        or publisher_name is not null and publisher_name not in (select name from publishers)
        or customer_id is not null and customer_id not in (select id from shop_customers)
),
counted as (
    select table_name, count(cell) as n_rows, count(cell) - count(cell[1]) as n_nulls
    from {{quality/declared_columns}}
    left join {{quality/stored_cells}} using (table_name, column_name)
    group by table_name, column_name
)
select table_name, n_rows, count(*)::int as n_columns, sum(n_nulls)::bigint as n_nulls, coalesce(n, 0) as n_orphans
from counted left join orphans using (table_name)
group by all
