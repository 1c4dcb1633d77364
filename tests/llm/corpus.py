"""Small test corpora and helpers. All texts, credentials and personal data in this directory are synthetic."""

import random
import re

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "one",
    "Two Words",
    "ÉCOLE İstanbul ΟΔΟΣ Straße é K ﬁ",
    "no break space\u0085next line \x1c\x00 control",
    "﻿😀 𝒳 astral 😀😀 planes 漢字かな",
    "it's I'M we'll 12345 3.14 <b>tags</b> #$%&|*",
    "same line\nsame line\n\n\n \n \nsame line\r\nsame line",
]


def generate_prose(seed, n_words, vocab_size=400):
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba re lo mi tan es or un the di".split()
    words = [
        "".join(syllables[int(digit)] for digit in str(word_id))
        for word_id in range(vocab_size)
    ]
    sampled_words = rng.choices(
        words, [1 / (rank + 3) for rank in range(vocab_size)], k=n_words
    )
    return " ".join(
        word + rng.choices(["", ",", "."], [20, 1, 2])[0] for word in sampled_words
    )


def make_documents_df(spark, texts, n_partitions=3):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA).repartition(
        n_partitions
    )


def by_id(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: row[key])


def read_sample_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def with_conflicting_columns(df, *names):
    """Add columns whose names may collide or need quoting, each holding its own name as a literal."""
    escaped_names = (name.replace("`", "``") for name in (*names, "x", "a.b", "c`d"))
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in escaped_names))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(df))
