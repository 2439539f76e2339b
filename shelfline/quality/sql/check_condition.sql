select 'stored' as origin, id as ref_id, rating from reviews where rating not between 0 and 10
union all
select 'incoming', row_id, try_cast(value as int) from {{quality/readable_cells}} where fault = 'check'
