with latest as (
    select v['id']::bigint as id, listed, v
    from {{quality/import_records}}
    where table_name = 'shop_customers' and sound
    qualify row_number() over (partition by v['id'] order by received_at desc, row_id desc) = 1
)
select
    id,
    if('name' in listed, v['name'], name) as name,
    if('email' in listed, v['email'], email) as email,
    if('address' in listed, v['address'], address) as address,
    if('phone' in listed, v['phone'], phone) as phone,
    if('account_creation_date' in listed, v['account_creation_date'], account_creation_date) as account_creation_date,
    case when v is null then 'kept' when shop_customers.id is null then 'inserted' else 'updated' end as outcome
from shop_customers full join latest using (id)
