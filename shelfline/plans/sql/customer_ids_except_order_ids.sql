select id from shop_customers where id not in (select id from book_orders)
