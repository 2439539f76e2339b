select table_name, column_name, parent_table, value as missing_value, count(*) as n_rows
from {{quality/stored_links}} link
where value is not null and not exists (
    from {{quality/stored_keys}} stored
    where stored.table_name = parent_table and kind = 'key' and stored.value = link.value
)
group by all
