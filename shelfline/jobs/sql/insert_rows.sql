select *, null::bigint as batch_id from books
union all
select v['id']::bigint, v['title'], v['author'], v['genre'], v['price']::decimal(6, 2), v['stock']::int,
    v['isbn'], v['publisher'], batch_id
from {{jobs/screened_records}}
where table_name = 'books'
qualify bool_and(refusal is null and not orphaned) over (partition by batch_id)
