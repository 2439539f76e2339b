with recursive contacts as (
    select id, 'email' as kind,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as contact
    from shop_customers
    where contains(email, '@')
    union all
    select id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g')
    from shop_customers
    where regexp_matches(phone, '[0-9]')
),
links as (select distinct a.id, b.id as other from contacts a join contacts b using (kind, contact)),
reached (customer_id, id) as (
    select id, id from shop_customers
    union
    select customer_id, other from reached join links using (id)
),
grouped as (select customer_id, min(id) as group_id from reached group by all)
select *, count(*) over (partition by group_id) as group_size from grouped
