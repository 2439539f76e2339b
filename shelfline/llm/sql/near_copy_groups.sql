with recursive
split as (select doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') as words from {{llm/lowered_texts}}),
placed as (select doc_id, len(words) as n, unnest(words) as word, unnest(range(len(words))) as place from split),
shingles as (
    select distinct doc_id, string_agg(word, ' ') over (
        partition by doc_id order by place rows between current row and 4 following
    ) as shingle
    from placed
    qualify place <= greatest(n - 5, 0)
),
sizes as (select doc_id, count(*) as n from shingles group by doc_id),
sized as (from shingles join sizes using (doc_id)),
links as (
    select one.doc_id, other.doc_id as partner
    from sized as one join sized as other on one.shingle = other.shingle and one.doc_id <> other.doc_id
    group by one.doc_id, other.doc_id, one.n, other.n
    having 100 * count(*) >= 75 * (one.n + other.n - count(*))
),
reached (doc_id, target) as (
    select doc_id, doc_id from documents
    union
    select reached.doc_id, partner from reached join links on target = links.doc_id
)
select
    doc_id,
    coalesce(n, 0) as n_shingles,
    (select min(target) from reached where reached.doc_id = documents.doc_id) as component_id,
    (select count(*) from links where links.doc_id = documents.doc_id) as n_links
from documents left join sizes using (doc_id)
