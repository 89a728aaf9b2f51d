-- A text without outer ASCII white space.
regexp_replace({{it}}, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')
