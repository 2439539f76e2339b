-- Every cell of the stored tables as text, in a list of one so that nulls survive the unpivot.
select 'publishers' as table_name, *
from (select [columns(*)::varchar] as '\0' from publishers) unpivot (cell for column_name in (*))
union all
select 'books' as table_name, *
from (select [columns(*)::varchar] as '\0' from books) unpivot (cell for column_name in (*))
union all
select 'book_editions' as table_name, *
from (select [columns(*)::varchar] as '\0' from book_editions) unpivot (cell for column_name in (*))
union all
select 'shop_customers' as table_name, *
from (select [columns(*)::varchar] as '\0' from shop_customers) unpivot (cell for column_name in (*))
union all
select 'customer_profiles' as table_name, *
from (select [columns(*)::varchar] as '\0' from customer_profiles) unpivot (cell for column_name in (*))
union all
select 'book_orders' as table_name, *
from (select [columns(*)::varchar] as '\0' from book_orders) unpivot (cell for column_name in (*))
union all
select 'order_details' as table_name, *
from (select [columns(*)::varchar] as '\0' from order_details) unpivot (cell for column_name in (*))
union all
select 'payments' as table_name, *
from (select [columns(*)::varchar] as '\0' from payments) unpivot (cell for column_name in (*))
union all
select 'reviews' as table_name, *
from (select [columns(*)::varchar] as '\0' from reviews) unpivot (cell for column_name in (*))
union all
select 'book_promotions' as table_name, *
from (select [columns(*)::varchar] as '\0' from book_promotions) unpivot (cell for column_name in (*))
