import pytest

from strandfront.llm.cli import main
from strandfront.llm.queries import RANK_FILE, TOKENIZER_FILE
from tests.llm.corpus import by_id, generate_prose


@pytest.fixture
def table(spark, tmp_path):
    def write_table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_command(name, *args):
        main([name, *args, f"{tmp_path}/{name}"])
        return f"{tmp_path}/{name}"

    return run_command


def test_pipeline_from_raw_documents_to_token_shards(spark, table, run):
    # The email address, password and benchmark item are synthetic test data.
    clean_text = generate_prose(1, 60)
    other_text = generate_prose(2, 60)
    item = "name the three rivers that meet below the old stone mill"
    texts = [
        clean_text,
        clean_text,
        "too short",
        f"{other_text} {item} mail ada@example.org password=hunter2x9",
    ]
    path = table(
        "raw",
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        "doc_id long, text string, source string",
    )
    path = run("filter-quality", path, table("labels", [], "doc_id long, quality int"))
    path = run(
        "decontaminate",
        run("deduplicate", path),
        table("items", [("q", item)], "item_id string, text string"),
    )
    path = run("encode", run("redact-secrets", run("redact-pii", path)), TOKENIZER_FILE)

    first, second = by_id(spark.read.parquet(run("shard", "--shards", "2", path)))
    assert (first.doc_id, second.doc_id, first.text) == (0, 3, clean_text)
    assert (
        second.text.startswith(f"{other_text} […] mail [EMAIL] ")
        and "hunter" not in second.text
    )
    assert (
        {first.shard, second.shard} == {0, 1} and first.token_ids and second.token_ids
    )


def test_extracts_articles_for_one_domain_from_archive(spark, table, run):
    pages = [
        (1, "https://news.example.org/a", "<nav>Home</nav><p>Café.</p>"),
        (2, "https://example.com/", "<p>No.</p>"),
    ]
    archive_path = run(
        "archive-pages", table("pages", pages, "page_id long, url string, html string")
    )
    texts_df = spark.read.parquet(
        run("extract-text", run("fetch-domain", archive_path, "example.org"))
    )
    assert texts_df.collect() == [(1, "https://news.example.org/a", "Café.")]


def test_chat_commands_write_results_and_reject_existing_output(spark, table, run):
    # The chat turns are synthetic test data.
    turns = [(1, 0, "user", "Hi"), (2, 0, "user", "Hi"), (2, 1, "assistant", "Hello")]
    log_path = table("log", turns, "conv_id long, turn int, role string, text string")
    assert (
        spark.read.parquet(run("format-chats", log_path))
        .select("conv_id", "n_turns")
        .collect()
        == [(2, 2)] * 2
    )
    with pytest.raises(FileExistsError):
        run("format-chats", log_path)
    nodes_df = spark.read.parquet(run("chat-trie", log_path) + "/nodes")
    assert sorted(nodes_df.select("depth", "text", "n_convs").collect()) == [
        (0, None, 2),
        (1, "Hi", 2),
        (2, "Hello", 1),
    ]


def test_collapses_repeated_runs_before_encoding(spark, table, run):
    path = table(
        "raw",
        [(0, "so\n" + "on and " * 9), (1, "as\nit was")],
        "doc_id long, text string",
    )
    rows = by_id(
        spark.read.parquet(run("encode-bytes", run("collapse-runs", path), RANK_FILE))
    )
    assert [(row.text, len(row.token_ids)) for row in rows] == [
        ("so on and", 3),
        ("as\nit was", 4),
    ]
