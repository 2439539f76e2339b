with records as materialized {{quality/import_records}}
select table_name, kind, value, count(*) filter (row_id is null) as n_stored, count(row_id) as n_incoming
from (from {{quality/stored_keys}} union all by name from {{quality/incoming_keys}})
group by all
