-- The columns of license_findings that concern the three plain names.
with split as (
    select doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words from {{llm/lowered_texts}}
),
placed as (select doc_id, unnest(words) as word, unnest(range(len(words))) as place from split),
places as (
    select doc_id, place, case
        when word in ('mit', 'apache') and lead(word) over onward = 'license' then word
        when (word, lead(word) over onward, lead(word, 2) over onward) = ('general', 'public', 'license') then 'gpl'
    end as label
    from placed
    window onward as (partition by doc_id order by place)
    qualify label is not null
)
select
    doc_id,
    len(words) as n_words,
    count(label) as n_base,
    min(place) as first_word,
    max(place) as last_word,
    coalesce(string_agg(distinct label, ',' order by label), '') as base_labels
from split left join places using (doc_id)
group by all
