with measured as (
    select *, (
        length(rtrim(title, ' ')) > 45 or length(rtrim(author, ' ')) > 35 or length(rtrim(genre, ' ')) > 35
        or length(rtrim(isbn, ' ')) > 13 or length(rtrim(publisher, ' ')) > 45
    ) is true as too_long
    from books
)
select id, title, round(price)::decimal(18, 0) as price, case
    when too_long then 'length'
    when id > min(id) over (partition by too_long, title) then 'unique'
    when id > min(id) over (partition by too_long, isbn) then 'unique'
    else 'migrated'
end as outcome
from measured
