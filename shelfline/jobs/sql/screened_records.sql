-- The import records, judged against the stored tables and earlier records alone.
with records as materialized {{quality/import_records}},
taken as materialized {{quality/taken_keys}}
select *, case
    when not sound then fault
    when row_id in (select row_id from taken where kind = 'key') then 'primary_key'
    when row_id in (select row_id from taken) then 'unique'
end as refusal, row_id in (select row_id from {{quality/unstored_parents}}) as orphaned
from records
