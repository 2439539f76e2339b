-- Every primary key, title and ISBN of the stored tables, as text.
select 'publishers' as table_name, 'key' as kind, name as value from publishers
union all select 'books', 'key', id::varchar from books
union all select 'books', 'title', title from books
union all select 'books', 'isbn', isbn from books
union all select 'book_editions', 'key', edition_id || ',' || book_id from book_editions
union all select 'shop_customers', 'key', id::varchar from shop_customers
union all select 'customer_profiles', 'key', customer_id::varchar from customer_profiles
union all select 'book_orders', 'key', id::varchar from book_orders
union all select 'order_details', 'key', id::varchar from order_details
union all select 'payments', 'key', id::varchar from payments
union all select 'reviews', 'key', id::varchar from reviews
