select row_id, table_name, column_name, omitted as defaulted, try_cast(value as bigint) as final_value
from {{quality/readable_cells}}
where default_value is not null
