with records as materialized {{quality/import_records}},
claims as (
    select *, count(*) over (partition by batch_id, table_name, kind, value) as in_batch
    from {{quality/incoming_keys}}
    where sound
),
conflicts as (
    select row_id from claims where in_batch > 1 or exists (
        from {{quality/stored_keys}} stored
        where (stored.table_name, stored.kind) = (claims.table_name, claims.kind)
            and stored.value is not distinct from claims.value
    )
)
select
    batch_id,
    count(*) as n_rows,
    count(*) filter (not readable) as n_unreadable,
    count(*) filter (readable and not sound) as n_unsound,
    count(*) filter (row_id in (from conflicts)) as n_conflicts,
    count(*) filter (row_id in (select row_id from {{quality/unstored_parents}})) as n_orphans,
    bool_and(sound and row_id not in (from conflicts union select row_id from {{quality/unstored_parents}})) as accepted
from records
group by batch_id
