select 'genre_or_bargain_books' as query_name, count(*) as n_rows from {{plans/genre_or_bargain_books}}
union all select 'genre_books_under_price', count(*) from {{plans/genre_books_under_price}}
union all select 'cheap_books_with_reviews', count(*) from {{plans/cheap_books_with_reviews}}
union all select 'times_ordered', count(*) from {{plans/times_ordered}}
union all select 'pricier_than_any', count(*) from {{plans/pricier_than_any}}
union all select 'cheaper_than_all', count(*) from {{plans/cheaper_than_all}}
union all select 'customers_by_order_status', count(*) from {{plans/customers_by_order_status}}
union all select 'small_or_no_orders', count(*) from {{plans/small_or_no_orders}}
union all select 'customer_order_reconciliation', count(*) from {{plans/customer_order_reconciliation}}
union all select 'customers_with_large_orders', count(*) from {{plans/customers_with_large_orders}}
union all select 'orders_above_average', count(*) from {{plans/orders_above_average}}
union all select 'repeat_customers', count(*) from {{plans/repeat_customers}}
union all select 'repeat_customers_in_order_ids', count(*) from {{plans/repeat_customers_in_order_ids}}
union all select 'customer_ids_except_order_ids', count(*) from {{plans/customer_ids_except_order_ids}}
