-- Digits with an optional minus sign, within 64 bits.
CASE WHEN regexp_full_match({{it}}, '-?[0-9]+') THEN try_cast({{it}} AS BIGINT) END
