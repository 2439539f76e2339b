select 'book_inventory' as view_name, count(*) as n_rows from {{plans/book_inventory}}
union all select 'low_stock_books', count(*) from {{plans/low_stock_books}}
union all select 'book_promotion_overview', count(*) from {{plans/book_promotion_overview}}
union all select 'book_edition_details', count(*) from {{plans/book_edition_details}}
union all select 'book_with_editions', count(*) from {{plans/book_with_editions}}
union all select 'books_never_reviewed', count(*) from {{plans/books_never_reviewed}}
union all select 'top_rated_books', count(*) from {{plans/top_rated_books}}
union all select 'most_purchased_books', count(*) from {{plans/most_purchased_books}}
union all select 'customers_by_genre', count(*) from {{plans/customers_by_genre}}
union all select 'customer_order_history', count(*) from {{plans/customer_order_history}}
union all select 'customer_purchase_summary', count(*) from {{plans/customer_purchase_summary}}
union all select 'customers_with_no_orders', count(*) from {{plans/customers_with_no_orders}}
union all select 'inactive_customers', count(*) from {{plans/inactive_customers}}
union all select 'recent_orders', count(*) from {{plans/recent_orders}}
union all select 'unpaid_orders', count(*) from {{plans/unpaid_orders}}
union all select 'payment_summary', count(*) from {{plans/payment_summary}}
union all select 'payment_method_stats', count(*) from {{plans/payment_method_stats}}
union all select 'daily_sales_summary', count(*) from {{plans/daily_sales_summary}}
