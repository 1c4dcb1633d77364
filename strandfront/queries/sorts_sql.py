"""DuckDB reference SQL for the sort validation queries."""


def _hash(column: str) -> str:
    signed_byte = "(('0x' || pair)::BIGINT + 128) % 256 - 128"
    hash_step = "lambda h, b: (31 * h + b + 4294967296) % 4294967296"
    byte_values = f"list_transform(regexp_extract_all(hex({column}), '..'), lambda pair: {signed_byte})"
    return f"((list_reduce(list_prepend(1, {byte_values}), {hash_step}) + 2147483648) % 4294967296 - 2147483648)::INT"


_RECORDS_CTES = f"""
    records AS (
        SELECT *, octet_length(rec_key) + octet_length(rec_value) AS size, {_hash("rec_key")} AS key_hash,
            {_hash("rec_value")} AS value_hash
        FROM sort_records
        WHERE side = 'input' OR (side = 'output' AND regexp_full_match(file_name, 'part-[0-9]{{5}}'))),
    written AS (SELECT * FROM records WHERE side = 'output')"""

SORT_FILE_STATISTICS = f"""
    WITH {_RECORDS_CTES}
    SELECT job_id, file_name, count(*) AS n_records, sum(size)::BIGINT AS n_bytes,
        bit_xor(xor(key_hash, value_hash)) AS checksum, min(rec_key) AS min_key, max(rec_key) AS max_key,
        coalesce(min_key >= lag(max_key) OVER (PARTITION BY job_id ORDER BY file_name), true) AS follows_previous
    FROM written GROUP BY job_id, file_name"""

SORT_ORDER_VIOLATIONS = f"""
    WITH {_RECORDS_CTES}
    SELECT job_id, file_name, record_pos, rec_key, lag(record_pos) OVER file AS previous_pos,
        lag(rec_key) OVER file AS previous_key
    FROM written WINDOW file AS (PARTITION BY job_id, file_name ORDER BY record_pos)
    QUALIFY rec_key < previous_key"""

PARTITION_VIOLATIONS = f"""
    WITH {_RECORDS_CTES}
    SELECT job_id, file_name, record_pos, n_files, try_cast(right(file_name, 5) AS INT) AS actual_file,
        (key_hash & 2147483647) % n_files AS expected_file
    FROM written
    JOIN (SELECT job_id, count(DISTINCT file_name)::INT AS n_files FROM written GROUP BY ALL) USING (job_id)
    WHERE actual_file != expected_file"""

SORT_VALIDATION = f"""
    WITH {_RECORDS_CTES},
    totals AS (
        SELECT job_id, count(*) FILTER (side = 'input') AS in_records,
            count(*) FILTER (side = 'output') AS out_records,
            sum(IF(side = 'input', size, 0))::BIGINT AS in_bytes,
            sum(IF(side = 'output', size, 0))::BIGINT AS out_bytes,
            bit_xor(IF(side = 'input', xor(key_hash, value_hash), 0)) AS in_checksum,
            bit_xor(IF(side = 'output', xor(key_hash, value_hash), 0)) AS out_checksum,
            (SELECT count(*) FROM ({SORT_ORDER_VIOLATIONS}) v WHERE v.job_id = r.job_id) AS n_unsorted,
            (SELECT count(*) FROM ({PARTITION_VIOLATIONS}) v WHERE v.job_id = r.job_id) AS n_misplaced
        FROM records r GROUP BY job_id)
    SELECT *, in_records = out_records AND in_bytes = out_bytes AND in_checksum = out_checksum
        AND n_unsorted + n_misplaced = 0 AS passed
    FROM totals"""

SORT_VALIDATION_DEEP = f"""
    WITH {_RECORDS_CTES}
    SELECT job_id, rec_key, rec_value, count(*) FILTER (side = 'input') AS n_input,
        count(*) FILTER (side = 'output') AS n_output
    FROM records GROUP BY ALL HAVING n_input != n_output"""

SORT_AND_VALIDATE = f"""
    WITH {_RECORDS_CTES},
    counts AS (SELECT job_id, count(DISTINCT file_name) AS n FROM written GROUP BY job_id),
    routed AS (
        SELECT job_id, rec_key, rec_value, coalesce(n, 1)::INT AS n_files,
            printf('part-%05d', (key_hash & 2147483647) % n_files) AS new_file
        FROM records LEFT JOIN counts USING (job_id) WHERE side = 'input'),
    placed AS (SELECT *, rank() OVER (PARTITION BY job_id, new_file ORDER BY rec_key) - 1 AS key_pos FROM routed)
    SELECT job_id, rec_key, rec_value, n_files, new_file AS file_name, key_pos, count(*) AS n_copies
    FROM placed GROUP BY ALL"""

RECORD_FILES_LOAD = """
    SELECT job_id, side, file_name,
        row_number() OVER (PARTITION BY job_id, side, file_name ORDER BY record_pos) - 1 AS record_no,
        rec_key, rec_value, ['none', 'record', 'block'][(job_id % 3 + 3) % 3 + 1] AS compression
    FROM sort_records"""
