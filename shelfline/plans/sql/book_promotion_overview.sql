select book_id, title, publisher_name, publishers.email as publisher_email,
    customer_id, shop_customers.name as customer_name, promotion_date
from book_promotions, books, publishers, shop_customers
where book_id = books.id and publisher_name = publishers.name and customer_id = shop_customers.id
