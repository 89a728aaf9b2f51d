-- The cleaned, distinct strings of a JSON array.
list_distinct([
    nullif(lower({{trimmed element ->> '$'}}), '')
    FOR element IN json_extract(try_cast({{it}} AS JSON), '$[*]')
    IF json_type(element) = 'VARCHAR'
])
