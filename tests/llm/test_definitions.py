"""Test reports against their SQL definitions run in DuckDB. Texts outside the sample corpus are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from schoolmark.llm import queries
from tests.helpers import assert_same_rows
from tests.llm.corpora import generate_prose

SQL_DEFINED_REPORTS = [
    "near_duplicate_report",
    "contamination_report",
    "seen_passage_report",
    "infilling_report",
]


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    """Write edge-case inputs: blank, short, duplicate and repetitive texts, sentinels, and non-ASCII characters."""
    folder = tmp_path_factory.mktemp("awkward")
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "é",
        "É",
        "🦉",
        " ",
        " ",
        "\n",
        "\x0b",
        "\xa0",
        "-",
        "<P",
        ">",
    ]
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "one two",
        "0 " * 500,
        "a\n<S>\nb",
        "\n" * 30,
        generate_prose(1),
        generate_prose(1).upper(),
    ]
    texts += [generate_prose(2, n_words) for n_words in (100, 110, 120, 200)] + [
        generate_prose(3) * 3,
        f"{generate_prose(4)} {generate_prose(1)}",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(60)]
    items = [
        None,
        "",
        "ONE, two",
        "é a",
        generate_prose(1, 20),
        generate_prose(1, 10),
        "0 " * 12,
    ]
    documents = {"doc_id": rng.sample(range(-100, 100), len(texts)), "text": texts}
    pq.write_table(pa.table(documents), folder / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": range(5, 5 + len(items)), "text": items}),
        folder / "benchmark.parquet",
    )
    return str(folder)


@pytest.mark.parametrize("inputs", ["medium", "awkward"])
@pytest.mark.parametrize("report", SQL_DEFINED_REPORTS)
def test_report_matches_sql_definition(spark, request, report, inputs):
    folder = request.getfixturevalue(inputs)
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
            table_name
        )
    expected = connection.sql(queries.read_report_sql(report))

    result_df = getattr(queries, report)(spark, folder)

    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
