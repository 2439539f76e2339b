-- Each import row once, with its first fault and, if it is readable, its values as the text map "v".
with summed as (
    select
        row_id,
        arg_min(fault, list_position(['mistyped', 'not_null', 'length', 'check'], fault)) as first_fault,
        arg_min(column_name, place) filter (fault = 'mistyped') as bad_column,
        list(column_name) filter (not omitted) as listed,
        map_from_entries(list((column_name, value))) as cells
    from {{quality/import_cells}}
    group by all
)
select
    row_id,
    batch_id,
    table_name,
    received_at,
    listed,
    bad_column,
    case when cells is null then 'malformed' else first_fault end as fault,
    cells is not null and bad_column is null as readable,
    fault is null as sound,
    case when readable then cells end as v
from (select distinct * from import_rows)
left join summed using (row_id)
