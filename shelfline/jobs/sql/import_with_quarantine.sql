with records as materialized {{jobs/screened_records}},
needs as materialized {{quality/unstored_parents}},
offers as materialized (
    select row_id, table_name as parent, value
    from {{quality/incoming_keys}}
    where kind = 'key' and row_id in (select row_id from records where refusal is null)
),
-- No chain of foreign keys is longer than two links, so one knock-on step is enough.
orphans as (select row_id from needs anti join offers using (parent, value)),
stranded as (select row_id from needs anti join (from offers anti join orphans using (row_id)) using (parent, value))
select row_id, table_name,
    coalesce(refusal, case when row_id in (from stranded) then 'foreign_key' else 'loaded' end) as outcome
from records
