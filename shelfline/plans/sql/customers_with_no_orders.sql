select id, name, email from shop_customers where id not in (select customer_id from book_orders)
