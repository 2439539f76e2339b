select id, order_date, row_number() over (order by order_date, id) as row_num from book_orders
