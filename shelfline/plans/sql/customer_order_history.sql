select customer_id, name, order_id, order_date, title as book_title, quantity, subtotal
from order_details, book_orders, shop_customers, books
where order_id = book_orders.id and customer_id = shop_customers.id and book_id = books.id
