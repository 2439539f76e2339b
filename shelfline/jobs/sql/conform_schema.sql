select
    row_id,
    case when readable then 'readable' else fault end as outcome,
    bad_column,
    v['id']::bigint as id,
    v['customer_id']::bigint as customer_id,
    v['order_date']::timestamp as order_date,
    v['total_amount']::decimal(18, 0) as total_amount,
    v['status'] as status
from {{quality/import_records}}
where table_name = 'book_orders'
