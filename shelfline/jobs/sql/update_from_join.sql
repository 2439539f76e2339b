with sources as (
    select v['edition_id']::bigint as edition_id, v['book_id']::bigint as book_id,
        count(*) as n, any_value(listed) as names, any_value(v) as given
    from {{quality/import_records}}
    where table_name = 'book_editions' and sound
    group by all
)
select
    edition_id,
    book_id,
    if(n = 1 and 'published_year' in names, given['published_year']::int, published_year) as published_year,
    if(n = 1 and 'edition_info' in names, given['edition_info'], edition_info) as edition_info,
    case when n = 1 then 'updated' when n > 1 then 'ambiguous' else 'unmatched' end as outcome
from book_editions left join sources using (edition_id, book_id)
