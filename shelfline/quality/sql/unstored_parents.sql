-- The parents that sound rows of the caller's "records" name and that aren't stored.
select row_id, parent, v[column_name] as value
from records, (values
    ('book_id', 'books'),
    ('customer_id', 'shop_customers'),
    ('order_id', 'book_orders'),
    ('publisher', 'publishers'),
    ('publisher_name', 'publishers')
) as links (column_name, parent)
where sound and v[column_name] is not null and not exists (
    from {{quality/stored_keys}} stored
    where stored.table_name = parent and kind = 'key' and stored.value = v[column_name]
)
