select * from {{quality/import_cells}}
qualify count(*) filter (fault = 'mistyped') over (partition by row_id) = 0
