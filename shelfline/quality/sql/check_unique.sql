select kind as column_name, value as repeated_value, n_stored, n_incoming
from {{quality/key_holders}}
where kind <> 'key' and n_stored + n_incoming > 1
