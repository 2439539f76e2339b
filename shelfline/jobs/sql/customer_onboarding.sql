with candidates as materialized (from {{jobs/screened_records}} where refusal is null),
everyone as (
    select id as customer_id, name, false as new_customer from shop_customers
    union all
    select v['id']::bigint, v['name'], true from candidates where table_name = 'shop_customers'
),
profiles as (
    select v['customer_id']::bigint as customer_id, v['preferred_genre'] as preferred_genre,
        coalesce(v['loyalty_points']::int, 0) as loyalty_points
    from candidates
    where table_name = 'customer_profiles'
)
select everyone.*, loyalty_points is not null as new_profile, preferred_genre, loyalty_points
from everyone left join profiles using (customer_id)
where new_customer or new_profile
