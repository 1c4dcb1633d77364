"""DuckDB reference SQL for the sequence and index queries."""

from strandfront.queries.inputs_sql import WHITE_SPACE


def _build_occurrence_ctes(
    k: int,
    source_table: str = "fasta_lines",
    keys: str = "file_name",
    text: str = "line",
) -> str:
    return f"""
    sequences AS (
        SELECT {keys}, upper(regexp_replace(string_agg({text}, '' ORDER BY byte_offset), '[^ACGTacgt]', '', 'g'))
            AS bases
        FROM {source_table} WHERE NOT starts_with(line, '>') GROUP BY {keys}),
    letters AS (
        SELECT {keys}, length(bases) AS size, unnest(string_split(bases, '')) AS letter,
            unnest(range(length(bases))) AS base_offset
        FROM sequences),
    occurrences AS (
        SELECT {keys}, base_offset, string_agg(letter, '') OVER (
            PARTITION BY {keys} ORDER BY base_offset ROWS BETWEEN CURRENT ROW AND {k - 1} FOLLOWING) AS kmer
        FROM letters QUALIFY base_offset + {k} <= size)"""


_POSTING_LIST_AGGREGATES = (
    "count(*) AS freq, list(base_offset ORDER BY base_offset) AS offsets"
)

KMER_INDEX_BUILD = f"WITH {_build_occurrence_ctes(3)} SELECT kmer, file_name, {_POSTING_LIST_AGGREGATES} FROM occurrences GROUP BY ALL"

KMER_INDEX_ACROSS_FILES = f"""
    SELECT kmer, file_name, (sum(freq) OVER record)::BIGINT AS total_freq, count(*) OVER record AS n_files,
        file_name || '->' || array_to_string(offsets, ',') AS entry
    FROM ({KMER_INDEX_BUILD}) WINDOW record AS (PARTITION BY kmer)"""

KMER_INDEX_LEGACY_CARRY = f"""
    WITH carried AS (
        SELECT *, concat(right(lag(line) OVER (PARTITION BY file_name ORDER BY byte_offset), 2), line) AS fed
        FROM fasta_lines WHERE NOT starts_with(line, '>')),
    {_build_occurrence_ctes(3, "carried", text="fed")}
    SELECT kmer, file_name, {_POSTING_LIST_AGGREGATES} FROM occurrences GROUP BY ALL"""

KMER_INDEX_PER_RECORD = rf"""
    WITH records AS (
        SELECT *, count_if(starts_with(line, '>')) OVER (PARTITION BY file_name ORDER BY byte_offset)::BIGINT
            AS record_no
        FROM fasta_lines),
    headers AS (SELECT * FROM records WHERE starts_with(line, '>')),
    {_build_occurrence_ctes(3, "records", "file_name, record_no")}
    SELECT file_name, record_no, kmer, regexp_extract(line, '^>([^ \t]*)', 1) AS record_name, {_POSTING_LIST_AGGREGATES}
    FROM occurrences LEFT JOIN headers USING (file_name, record_no) GROUP BY ALL"""

FASTA_CLEAN = """
    SELECT file_name, byte_offset, regexp_replace(line, '[^ACGTacgt]', '', 'g') AS bases
    FROM fasta_lines WHERE NOT starts_with(line, '>')"""

KMER_FREQUENCY = f"""
    WITH {_build_occurrence_ctes(4)}
    SELECT kmer, count(*) AS freq, count(DISTINCT file_name) AS n_files FROM occurrences GROUP BY ALL"""

KMER_COUNTS_PER_FILE = f"SELECT file_name, kmer, freq FROM ({KMER_INDEX_BUILD})"

KMER_GAPS = f"""
    WITH {_build_occurrence_ctes(3)}
    SELECT file_name, base_offset, kmer, row_number() OVER same AS occurrence_no,
        base_offset - lag(base_offset) OVER same AS gap
    FROM occurrences WINDOW same AS (PARTITION BY file_name, kmer ORDER BY base_offset)"""

INDEX_SEQUENCE_LOOKUP = f"""
    WITH {_build_occurrence_ctes(21)},
    probes AS (
        SELECT line_id, upper(field) AS probe
        FROM (SELECT line_id, string_split_regex(line, '{WHITE_SPACE}')[2] AS field FROM read_lines)
        WHERE regexp_full_match(field, '[ACGTacgt]{{21,}}')),
    seeded AS MATERIALIZED (SELECT * FROM probes JOIN occurrences ON kmer = left(probe, 21)),
    hits AS (
        SELECT line_id, file_name, base_offset FROM seeded JOIN sequences USING (file_name)
        WHERE substr(bases, base_offset + 1, length(probe)) = probe)
    SELECT line_id, count(file_name) AS n_hits, count(DISTINCT file_name) AS n_files,
        min(file_name) AS first_file, first(base_offset ORDER BY file_name, base_offset) AS first_offset
    FROM probes LEFT JOIN hits USING (line_id) GROUP BY ALL"""

_ENTRY_PATTERN = "[^:;>]+->[0-9]{1,18}(,[0-9]{1,18})*"

INDEX_TEXT_LOAD = rf"""
    WITH lines AS (
        SELECT line_id, origin, line, string_split(substr(split_part(line, ':', 3), 2), ';') AS entries
        FROM posting_lines
        WHERE origin IN ('primary', 'replica')
            AND regexp_full_match(line, '[A-Za-z]+\t[A-Za-z]+:[0-9]{{1,18}}:\[{_ENTRY_PATTERN}(;{_ENTRY_PATTERN})*'))
    SELECT line_id, entry_no::INT AS entry_no, origin, upper(regexp_extract(line, '\t(\w+)', 1)) AS kmer,
        split_part(entry, '->', 1) AS file_name,
        list_sort(try_cast(string_split(split_part(entry, '->', 2), ',') AS BIGINT[])) AS offsets,
        try_cast(split_part(line, ':', 2) AS BIGINT) AS stated_freq,
        stated_freq = sum(len(offsets)) OVER (PARTITION BY line_id) AS freq_matches
    FROM (SELECT *, unnest(entries) AS entry, unnest(range(len(entries))) AS entry_no FROM lines)"""

OCCURRENCE_DEDUP = """
    WITH fields AS (
        SELECT line_id, list_transform(string_split(line, ':'), lambda field: trim(field, ' ')) AS f
        FROM posting_lines WHERE origin = 'delta')
    SELECT upper(f[1]) AS kmer, f[3] AS file_name, f[4]::BIGINT AS base_offset, count(*) AS n_copies,
        min(line_id) AS first_line_id
    FROM fields WHERE regexp_full_match(array_to_string(f, ':'), '[A-Za-z]+:[0-9]{1,18}:[^:;>]+:[0-9]{1,18}')
    GROUP BY ALL"""

INDEX_MERGE_UPSERT = f"""
    WITH pooled AS (
        SELECT kmer, file_name, unnest(offsets) AS base_offset, true AS known
        FROM ({INDEX_TEXT_LOAD}) WHERE origin = 'primary'
        UNION ALL SELECT kmer, file_name, base_offset, false FROM ({OCCURRENCE_DEDUP}))
    SELECT kmer, file_name, {_POSTING_LIST_AGGREGATES},
        CASE WHEN bool_and(old) THEN 'unchanged' WHEN bool_or(old) THEN 'updated' ELSE 'inserted' END AS outcome
    FROM (SELECT kmer, file_name, base_offset, bool_or(known) AS old FROM pooled GROUP BY ALL)
    GROUP BY kmer, file_name"""

INDEX_COMPARE = f"""
    WITH lists AS (
        SELECT kmer, lower(file_name) AS file_name,
            list_sort(flatten(list(offsets) FILTER (origin = 'primary'))) AS here,
            list_sort(flatten(list(offsets) FILTER (origin = 'replica'))) AS there
        FROM ({INDEX_TEXT_LOAD}) GROUP BY ALL)
    SELECT kmer, file_name, coalesce(len(here), 0) AS n_primary, coalesce(len(there), 0) AS n_replica,
        CASE WHEN there IS NULL THEN 'only_primary' WHEN here IS NULL THEN 'only_replica' ELSE 'offsets' END
            AS difference
    FROM lists WHERE here IS DISTINCT FROM there"""

KMER_INDEX_PAGED = f"""
    WITH {_build_occurrence_ctes(3)}
    SELECT kmer, file_name, base_offset // 4096 AS page_no, count(*)::INT AS n_offsets,
        list(base_offset ORDER BY base_offset) AS offsets,
        (sum(count(*)) OVER (PARTITION BY kmer, file_name))::BIGINT AS freq
    FROM occurrences GROUP BY kmer, file_name, page_no"""
