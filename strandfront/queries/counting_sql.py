"""DuckDB reference SQL for the counting queries."""

from strandfront.queries.inputs_sql import WHITE_SPACE

# DuckDB lowercases character by character, so this is only valid for text without a final sigma or a dotted capital I.
WORD_COUNT = r"""
    WITH lines AS (
        SELECT unnest(string_split_regex(regexp_replace(text, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n')) AS line
        FROM documents WHERE text != '')
    SELECT word, count(*) AS n
    FROM (
        SELECT unnest(string_split(rtrim(lower(line), ' '), ' ')) AS word
        FROM lines WHERE NOT regexp_full_match(line, ' +'))
    GROUP BY ALL"""

TRIPLET_COUNT = f"""
    WITH reads AS (
        SELECT f[1] AS chromosome, f[2] AS bases, unnest(range(1, length(f[2]) - 1)) AS place
        FROM (SELECT string_split_regex(line, '{WHITE_SPACE}') AS f FROM read_lines))
    SELECT chromosome, substr(bases, place, 3) AS triplet, count(*) AS n FROM reads GROUP BY ALL"""
