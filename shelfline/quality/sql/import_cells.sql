-- One row per well-formed import row and column of its table. "value" is the typed value as text.
with declared as {{quality/declared_columns}},
layouts as (select table_name, list(column_name order by place) as names from declared group by all),
split as (
    select distinct
        row_id,
        table_name,
        names,
        coalesce(string_split(column_list, ','), names) as listed,
        regexp_extract_all(',' || csv_text, ',("(?:[^"]|"")*"|[^",]*)', 1) as fields
    from import_rows join layouts using (table_name)
    where regexp_full_match(csv_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*')
),
texts as (
    select
        row_id,
        declared.*,
        not list_contains(listed, column_name) as omitted,
        fields[list_position(listed, column_name)] as field,
        nullif(case when field like '"%' then replace(field[2:-2], '""', '"') else field end, '') as given,
        trim(given, ' ') as bare
    from split join declared using (table_name)
    where list_has_all(names, listed) and list_unique(listed) = len(listed) and len(fields) = len(listed)
),
typed as (
    select *, case
        when omitted then default_value
        when kind = 'text' then given
        when kind = 'int' and regexp_full_match(bare, '[+-]?\d+') then try_cast(bare as int)::varchar
        when kind = 'bigint' and regexp_full_match(bare, '[+-]?\d+') then try_cast(bare as bigint)::varchar
        when kind = 'price' and regexp_full_match(bare, '[+-]?\d+(\.\d+)?')
            then try_cast(bare as decimal(6, 2))::varchar
        when kind = 'amount' and regexp_full_match(bare, '[+-]?\d+(\.\d+)?')
            then try_cast(bare as decimal(18, 0))::varchar
        when bare like '0000%' then null
        when kind = 'date' and regexp_full_match(bare, '\d{4}-\d\d?-\d\d?') then try_cast(bare as date)::varchar
        when kind = 'time' and regexp_full_match(bare, '\d{4}-\d\d?-\d\d?( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            then try_cast(bare as timestamp)::varchar
    end as value
    from texts
)
select *, case
    when given is not null and value is null then 'mistyped'
    when required and value is null then 'not_null'
    when length(rtrim(value, ' ')) > width then 'length'
    when column_name = 'rating' and try_cast(value as int) not between 0 and 10 then 'check'
end as fault
from typed
