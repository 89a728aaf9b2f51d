-- A time as ISO 8601 text, without a fraction of zero.
replace(strftime({{it}}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
