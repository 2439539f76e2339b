select book_id, publisher_name, customer_id, promotion_date from book_promotions
