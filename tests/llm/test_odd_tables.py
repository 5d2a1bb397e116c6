"""Every operator and stage on empty tables, and on null, repeated and oddly named input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from indexloom.llm import queries
from indexloom.llm.decontamination import find_leaks
from indexloom.llm.language import identify_languages, train_language_model
from indexloom.llm.line_chunks import remove_repeated_chunks
from indexloom.llm.main_text import extract_main_text
from indexloom.llm.personal_data import find_personal_data
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import create_arrow_table, create_dataframe, collect_sorted_rows

# Names that the operators use inside or for their results, and some that need quoting.
CONFLICTING_COLUMNS = """id digest row rest salt node root hash leaks spans Score predicted lang_pred removed_lines ids toxic
    shard offset word draw lines held_out a.b""".split()
EXTRA_COLUMNS_DDL = ", ".join(f"`{name}` STRING" for name in CONFLICTING_COLUMNS)
SCHEMAS = {
    "documents": f"doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, {EXTRA_COLUMNS_DDL}",
    "pages": f"page_id BIGINT, url STRING, html STRING, text STRING, n_chars BIGINT, {EXTRA_COLUMNS_DDL}",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, toxic INT, text STRING",
}
IDS = [*range(len(EDGE_CASE_TEXTS)), 4, 5, None, None]
ROWS = [
    (doc_id, text, "xx" if doc_id else None, None, None, *CONFLICTING_COLUMNS)
    for doc_id, text in zip(
        IDS,
        [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[4], "same id, other text", "no id", None],
    )
]
EDGE_CASE_TABLES = {
    "documents": ROWS,
    "pages": [(doc_id, None, text, "old", *rest) for doc_id, text, _, _, *rest in ROWS],
    "embeddings": [(vec_id, None) for vec_id in IDS],
    "benchmark": [(None, None), (1, ""), (1, "")],
    "labels": [(0, 1), (4, 0), (4, 0), (5, None), (None, 1)],
}
QUERIES = [
    queries.page_texts,
    queries.benchmark_leaks,
    queries.deduplicated_lines,
    queries.bpe_round_trip,
    queries.stored_tokens,
    queries.simhash_groups,
    queries.personal_data_spans,
    queries.document_languages,
    queries.embedding_groups,
    queries.toxicity_scores,
]


def write_landed_tables(folder, tables: dict[str, list]) -> str:
    for name, layout in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(layout, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    return write_landed_tables(tmp_path_factory.mktemp("odd_corpus"), EDGE_CASE_TABLES)


def collect_first_columns(spark, data_dir: str, functions: list) -> dict[str, list]:
    def first_column(query) -> list:
        result = query(spark, data_dir)
        return [row[0] for row in collect_sorted_rows(result)]

    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                (query.__name__ for query in functions),
                pool.map(first_column, functions),
            )
        )


def test_empty_tables_give_no_rows(spark, tmp_path):
    results = collect_first_columns(
        spark, write_landed_tables(tmp_path, {}), [run, *QUERIES]
    )
    assert results == dict.fromkeys(results, [])


def test_every_odd_row_gets_one_result(spark, odd_corpus):
    results = collect_first_columns(spark, odd_corpus, QUERIES)
    assert results == dict.fromkeys(results, [*sorted(IDS[:-2]), None, None])


def test_other_columns_pass_through_and_results_replace_their_namesakes(
    spark, odd_corpus
):
    docs, pages, _, benchmark, _ = (
        queries.read_table(spark, odd_corpus, name) for name in SCHEMAS
    )
    results = {
        ("text",): extract_main_text(pages),
        ("leaks",): find_leaks(docs, benchmark),
        ("text", "removed_lines"): remove_repeated_chunks(docs),
        ("spans",): find_personal_data(docs),
        ("lang_pred", "score"): identify_languages(docs, train_language_model(docs)),
    }
    for added, result in results.items():
        assert tuple(result.columns[-len(added) :]) == added
        kept = {
            name: value
            for name, value in result.first().asDict().items()
            if name == value
        }
        assert list(kept) == [
            name for name in CONFLICTING_COLUMNS if name.lower() not in added
        ]


@pytest.mark.parametrize(
    ("name", "stage"), STAGES[:-1], ids=[name for name, _ in STAGES[:-1]]
)
def test_a_stage_leaves_odd_but_clean_rows_as_they_are(spark, odd_corpus, name, stage):
    docs = queries.read_table(spark, odd_corpus, "documents")
    # The blank texts are near duplicates of the null one, and one row is there twice.
    kept = (
        [ROWS[0], *ROWS[4:12], *ROWS[13:15]] if name == "simhash_near_dedup" else ROWS
    )
    result = stage(spark, docs, odd_corpus)
    assert result.dtypes == docs.dtypes
    assert collect_sorted_rows(result) == collect_sorted_rows(
        create_dataframe(spark, SCHEMAS["documents"], kept)
    )


def test_the_last_stage_gives_every_odd_row_its_text_back(spark, odd_corpus):
    docs = queries.read_table(spark, odd_corpus, "documents")
    tokens = STAGES[-1][1](spark, docs, odd_corpus)
    assert collect_sorted_rows(tokens, "doc_id", "text", "row") == collect_sorted_rows(
        docs.fillna({"text": ""}), "doc_id", "text", "row"
    )


def test_bytes_that_are_no_utf8_are_read_as_replacement_characters(spark):
    # The text is corrupted on purpose.
    docs = spark.sql(
        "SELECT 1 AS doc_id, concat(CAST(X'FF' AS STRING), ' jo@example.org') AS text"
    )
    assert collect_sorted_rows(
        find_personal_data(docs).selectExpr("inline(spans)")
    ) == [("email", 2, 16)]
