select table_name, case when sound then 'sound' when readable then 'unsound' else fault end as outcome,
    count(*) as n_rows, max(received_at) as last_received_at
from {{quality/import_records}}
group by all
