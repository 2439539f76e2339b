with
publisher as (
    select name, if(
        list_max([length(rtrim(t, ' ')) for t in [name, email, address, phone]]) > 255, 'length', 'kept'
    ) as outcome
    from publishers
),
customer as (
    select id, if(
        list_max([length(rtrim(t, ' ')) for t in [name, email, address, phone, account_creation_date]]) > 255,
        'length',
        'kept'
    ) as outcome
    from shop_customers
),
faulted_book as (
    select id, title, isbn, case
        when list_max([length(rtrim(t, ' ')) for t in [title, author, genre, isbn, books.publisher]]) > 255 then 'length'
        when p.outcome is null then 'foreign_key'
        when p.outcome <> 'kept' then 'parent_removed'
    end as fault
    from books left join publisher as p on books.publisher = p.name
),
book as (
    select id, coalesce(fault, if(
        id > least(min(id) over (partition by fault, title), min(id) over (partition by fault, isbn)), 'duplicate', 'kept'
    )) as outcome
    from faulted_book
),
book_order as (
    select book_orders.id, case
        when length(rtrim(status, ' ')) > 255 then 'length'
        when c.outcome is null then 'foreign_key'
        when c.outcome <> 'kept' then 'parent_removed'
        else 'kept'
    end as outcome
    from book_orders left join customer as c on customer_id = c.id
),
leaves (table_name, row_key, own_fault, parents, pair, id) as (
    select 'customer_profiles', customer_id::varchar,
        if(length(rtrim(gender, ' ')) > 10 or length(rtrim(preferred_genre, ' ')) > 30, 'length', null),
        [c.outcome], null, null
    from customer_profiles left join customer as c on customer_id = c.id
    union all
    select 'book_editions', edition_id || ',' || book_id, if(length(rtrim(edition_info, ' ')) > 100, 'length', null),
        [b.outcome], null, null
    from book_editions left join book as b on book_id = b.id
    union all
    select 'order_details', order_details.id::varchar, null, [o.outcome, b.outcome], null, null
    from order_details left join book_order as o on order_id = o.id left join book as b on book_id = b.id
    union all
    select 'payments', payments.id::varchar, case
        when length(rtrim(payment_method, ' ')) > 255 then 'length'
        when payment_method not in ('Credit Card', 'Debit Card', 'Cash', 'Gift Card') then 'payment_method'
    end, [o.outcome, b.outcome], null, null
    from payments left join book_order as o on order_id = o.id left join book as b on book_id = b.id
    union all
    select 'reviews', reviews.id::varchar, case
        when length(rtrim(review_text, ' ')) > 255 then 'length'
        when rating not between 0 and 10 then 'check'
    end, [c.outcome, b.outcome], [customer_id, book_id], reviews.id
    from reviews left join customer as c on customer_id = c.id left join book as b on book_id = b.id
    union all
    select 'book_promotions', '', if(length(rtrim(publisher_name, ' ')) > 255, 'length', null), [
        if(book_id is null, 'kept', b.outcome),
        if(publisher_name is null, 'kept', p.outcome),
        if(customer_id is null, 'kept', c.outcome)
    ], null, null
    from book_promotions
    left join book as b on book_id = b.id
    left join publisher as p on publisher_name = p.name
    left join customer as c on customer_id = c.id
),
faulted_leaves as (
    select *, coalesce(own_fault, case
        when list_count(parents) < len(parents) then 'foreign_key'
        when list_distinct(parents) <> ['kept'] then 'parent_removed'
    end) as fault
    from leaves
),
judged (table_name, row_key, outcome) as (
    select table_name, row_key, coalesce(fault, if(id > min(id) over (partition by fault, pair), 'duplicate', 'kept'))
    from faulted_leaves
    union all select 'publishers', name, outcome from publisher
    union all select 'shop_customers', id::varchar, outcome from customer
    union all select 'books', id::varchar, outcome from book
    union all select 'book_orders', id::varchar, outcome from book_order
)
select table_name, outcome, if(outcome = 'kept', '', judged.row_key) as row_key, count(*) as n_rows
from judged
group by all
