-- All columns of language_model_scores but the tree's own score.
with tokens as (
    select
        doc_id,
        fold_of(doc_id, 7) = 2 as held_out,
        unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' end ')) as token
    from {{llm/lowered_texts}}
),
counts as (select token, count(*) as n from tokens where not held_out group by token)
select
    doc_id,
    held_out,
    count(*) as n_tokens,
    count(n) as n_known,
    (select sum(n)::bigint from counts) as train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (select sum(n) + count(*) + 1 from counts))) as base_score
from tokens left join counts using (token)
group by doc_id, held_out
