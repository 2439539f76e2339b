select row_id, table_name, column_name, width, length(rtrim(value, ' '))::int as text_length
from {{quality/readable_cells}}
where fault = 'length'
