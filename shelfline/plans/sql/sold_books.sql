-- Every order line whose order and book are stored.
select order_id, customer_id, order_date, date_trunc('month', order_date)::date as sale_month,
    book_id, title, genre, publisher, quantity, subtotal
from order_details, book_orders, books
where order_id = book_orders.id and book_id = books.id
