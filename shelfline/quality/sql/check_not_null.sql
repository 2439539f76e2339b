select row_id, table_name, column_name, omitted from {{quality/readable_cells}} where fault = 'not_null'
