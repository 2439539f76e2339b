-- Every foreign key value of the stored tables, as text.
select 'books' as table_name, 'publisher' as column_name, 'publishers' as parent_table, publisher as value from books
union all select 'book_editions', 'book_id', 'books', book_id::varchar from book_editions
union all select 'customer_profiles', 'customer_id', 'shop_customers', customer_id::varchar from customer_profiles
union all select 'book_orders', 'customer_id', 'shop_customers', customer_id::varchar from book_orders
union all select 'order_details', 'order_id', 'book_orders', order_id::varchar from order_details
union all select 'order_details', 'book_id', 'books', book_id::varchar from order_details
union all select 'payments', 'order_id', 'book_orders', order_id::varchar from payments
union all select 'payments', 'book_id', 'books', book_id::varchar from payments
union all select 'reviews', 'customer_id', 'shop_customers', customer_id::varchar from reviews
union all select 'reviews', 'book_id', 'books', book_id::varchar from reviews
union all select 'book_promotions', 'book_id', 'books', book_id::varchar from book_promotions
union all select 'book_promotions', 'publisher_name', 'publishers', publisher_name from book_promotions
union all select 'book_promotions', 'customer_id', 'shop_customers', customer_id::varchar from book_promotions
