-- The keys of sound rows of the caller's "records" that are stored or that an earlier sound row has.
with claims as (
    select *, row_number() over (partition by table_name, kind, value order by row_id) as turn
    from {{quality/incoming_keys}}
    where sound
)
select row_id, kind from claims where turn > 1 or exists (
    from {{quality/stored_keys}} stored
    where (stored.table_name, stored.kind) = (claims.table_name, claims.kind)
        and stored.value is not distinct from claims.value
)
