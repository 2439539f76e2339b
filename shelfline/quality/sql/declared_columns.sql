-- The columns of the stored tables, stated apart from the library's own declarations.
select * from (values
    ('publishers', 1, 'name', 'text', true, 255, null),
    ('publishers', 2, 'email', 'text', true, 255, null),
    ('publishers', 3, 'address', 'text', true, 255, null),
    ('publishers', 4, 'phone', 'text', true, 255, null),
    ('books', 1, 'id', 'bigint', true, null, null),
    ('books', 2, 'title', 'text', true, 255, null),
    ('books', 3, 'author', 'text', true, 255, null),
    ('books', 4, 'genre', 'text', false, 255, null),
    ('books', 5, 'price', 'price', true, null, null),
    ('books', 6, 'stock', 'int', false, null, '20'),
    ('books', 7, 'isbn', 'text', false, 255, null),
    ('books', 8, 'publisher', 'text', true, 255, null),
    ('book_editions', 1, 'edition_id', 'bigint', true, null, null),
    ('book_editions', 2, 'book_id', 'bigint', true, null, null),
    ('book_editions', 3, 'published_year', 'int', false, null, null),
    ('book_editions', 4, 'edition_info', 'text', false, 100, null),
    ('shop_customers', 1, 'id', 'bigint', true, null, null),
    ('shop_customers', 2, 'name', 'text', true, 255, null),
    ('shop_customers', 3, 'email', 'text', false, 255, null),
    ('shop_customers', 4, 'address', 'text', true, 255, null),
    ('shop_customers', 5, 'phone', 'text', false, 255, null),
    ('shop_customers', 6, 'account_creation_date', 'text', true, 255, null),
    ('customer_profiles', 1, 'customer_id', 'bigint', true, null, null),
    ('customer_profiles', 2, 'date_of_birth', 'date', false, null, null),
    ('customer_profiles', 3, 'gender', 'text', false, 10, null),
    ('customer_profiles', 4, 'preferred_genre', 'text', false, 30, null),
    ('customer_profiles', 5, 'loyalty_points', 'int', false, null, null),
    ('book_orders', 1, 'id', 'bigint', true, null, null),
    ('book_orders', 2, 'customer_id', 'bigint', true, null, null),
    ('book_orders', 3, 'order_date', 'time', true, null, null),
    ('book_orders', 4, 'total_amount', 'amount', true, null, null),
    ('book_orders', 5, 'status', 'text', false, 255, null),
    ('order_details', 1, 'id', 'bigint', true, null, null),
    ('order_details', 2, 'order_id', 'bigint', true, null, null),
    ('order_details', 3, 'book_id', 'bigint', true, null, null),
    ('order_details', 4, 'quantity', 'int', true, null, null),
    ('order_details', 5, 'subtotal', 'int', true, null, null),
    ('payments', 1, 'id', 'bigint', true, null, null),
    ('payments', 2, 'order_id', 'bigint', true, null, null),
    ('payments', 3, 'book_id', 'bigint', true, null, '3'),
    ('payments', 4, 'payment_method', 'text', true, 255, null),
    ('payments', 5, 'payment_date', 'time', false, null, null),
    ('payments', 6, 'payment_amount', 'int', true, null, null),
    ('reviews', 1, 'id', 'bigint', true, null, null),
    ('reviews', 2, 'customer_id', 'bigint', true, null, null),
    ('reviews', 3, 'book_id', 'bigint', true, null, '3'),
    ('reviews', 4, 'rating', 'int', true, null, '5'),
    ('reviews', 5, 'review_text', 'text', false, 255, null),
    ('reviews', 6, 'review_date', 'date', false, null, null),
    ('book_promotions', 1, 'book_id', 'bigint', false, null, null),
    ('book_promotions', 2, 'publisher_name', 'text', false, 255, null),
    ('book_promotions', 3, 'customer_id', 'bigint', false, null, null),
    ('book_promotions', 4, 'promotion_date', 'time', false, null, null)
) as declared (table_name, place, column_name, kind, required, width, default_value)
