-- Every primary key, title and ISBN in the readable rows of the caller's "records", as text.
select row_id, batch_id, table_name, sound, 'key' as kind, case table_name
    when 'publishers' then v['name']
    when 'customer_profiles' then v['customer_id']
    when 'book_editions' then v['edition_id'] || ',' || v['book_id']
    else v['id']
end as value
from records
where readable and table_name <> 'book_promotions'
union all
select row_id, batch_id, table_name, sound, kind, v[kind]
from records, (values ('title'), ('isbn')) as kinds (kind)
where readable and table_name = 'books'
