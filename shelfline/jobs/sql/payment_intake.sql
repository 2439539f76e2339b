select
    row_id,
    v['id']::bigint as id,
    v['order_id']::bigint as order_id,
    v['book_id']::bigint as book_id,
    v['payment_method'] as payment_method,
    v['payment_date']::timestamp as payment_date,
    v['payment_amount']::int as payment_amount,
    case
        when not sound then 'invalid'
        when refusal is not null then refusal
        when orphaned then 'foreign_key'
        when payment_method in ('Credit Card', 'Debit Card', 'Cash', 'Gift Card') then 'accepted'
        else 'payment_method'
    end as outcome
from {{jobs/screened_records}}
where table_name = 'payments'
