with recursive successors as (
    select book_id, first(new_book_id order by changed_at, change_id) as successor
    from change_requests
    where op = 'rekey_book' and book_id is not null and new_book_id is not null
    group by all
),
-- Walks backwards from the ends of the chains, so it never enters a loop.
ended (book_id, final_id, hops) as (
    select book_id, successor, 1::bigint from successors where successor not in (select book_id from successors)
    union all
    select successors.book_id, final_id, hops + 1 from successors join ended on successor = ended.book_id
)
select book_id, final_id, hops, final_id is null as looped from successors left join ended using (book_id)
