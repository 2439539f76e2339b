with cells as materialized {{quality/stored_cells}},
declared as {{quality/declared_columns}},
key_rules (table_name, kind, rule_name, column_names) as (values
    ('publishers', 'key', 'primary_key', 'name'),
    ('books', 'key', 'primary_key', 'id'),
    ('books', 'title', 'unique', 'title'),
    ('books', 'isbn', 'unique', 'isbn'),
    ('book_editions', 'key', 'primary_key', 'edition_id,book_id'),
    ('shop_customers', 'key', 'primary_key', 'id'),
    ('customer_profiles', 'key', 'primary_key', 'customer_id'),
    ('book_orders', 'key', 'primary_key', 'id'),
    ('order_details', 'key', 'primary_key', 'id'),
    ('payments', 'key', 'primary_key', 'id'),
    ('reviews', 'key', 'primary_key', 'id')
),
repeats as (
    select table_name, kind, count(*) as n from {{quality/stored_keys}} group by table_name, kind, value having n > 1
)
select table_name, 'not_null' as rule_name, column_name as column_names, count(cell) - count(cell[1]) as n_rows
from declared left join cells using (table_name, column_name) where required group by all
union all
select table_name, 'length', column_name, count(*) filter (length(rtrim(cell[1], ' ')) > width)
from declared left join cells using (table_name, column_name) where kind = 'text' group by all
union all
select table_name, rule_name, column_names, coalesce(sum(n), 0)::bigint
from key_rules left join repeats using (table_name, kind) group by all
union all
select table_name, 'foreign_key', column_name, coalesce(sum(n_rows), 0)::bigint
from declared left join {{quality/check_foreign_key}} using (table_name, column_name)
where column_name in ('book_id', 'customer_id', 'order_id', 'publisher', 'publisher_name') group by all
union all
select 'reviews', 'check', 'rating', count(*) from reviews where rating not between 0 and 10
union all
select 'reviews', 'duplicate_review', 'customer_id,book_id', count(*)
from (from reviews qualify count(*) over (partition by customer_id, book_id) > 1)
union all
select 'payments', 'payment_method', 'payment_method', count(*) from {{quality/validate_payment_method}}
