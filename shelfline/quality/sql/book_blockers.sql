select 'order_details' as child_table, book_id from order_details
union all select 'payments', book_id from payments
union all select 'book_editions', book_id from book_editions
union all select 'book_promotions', book_id from book_promotions where book_id is not null
