import pytest

import corpus_pipeline
from tests.llm.corpora import make_prose, table, with_conflicting_columns
from tests.llm.test_quality import labelled
from tillwatch.llm import queries

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOCS = labelled(range(120))
LEAK = make_prose(500, 14)
ORIGINAL = make_prose(501, 200)
# The email address and the token are synthetic test values.
FAKE_SECRET = "q7ZtR2mWx9LkB4vNc8HsY3dPf6JgU1aE5oTiK0bX"
INJECTED_TEXTS = {
    200: ORIGINAL,
    201: ORIGINAL,
    202: f"{ORIGINAL} Bade fi.",
    203: f"{make_prose(502, 50)} {LEAK}",
    204: f"{make_prose(503, 90)} Write ann@example.org now.",
    205: None,
    206: "",
    207: "\n".join(make_prose(seed, 40) for seed in range(600, 1600)),
    208: f'{make_prose(505, 90)} Set token = "{FAKE_SECRET}" now.',
    None: make_prose(504, 60),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [row[:2] for row in CLEAN_DOCS] + list(INJECTED_TEXTS.items())
    texts += [(doc_id, INJECTED_TEXTS[doc_id]) for doc_id in (203, 204, 205)]
    tables = {
        "documents": table(
            spark, DOCUMENT_SCHEMA, [(*row, None, None, None) for row in texts]
        ),
        "labels": table(
            spark, "doc_id long, quality int", [row[::2] for row in CLEAN_DOCS]
        ),
        "benchmark": table(spark, "item_id long, text string", [(1, LEAK)]),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_retains_clean_documents(spark, data_dir):
    output_rows = corpus_pipeline.run(spark, data_dir).collect()
    expected = {
        doc_id: text for doc_id, text, is_high_quality in CLEAN_DOCS if is_high_quality
    }
    expected |= {doc_id: INJECTED_TEXTS[doc_id] for doc_id in (200, 207, None)}
    expected[204] = INJECTED_TEXTS[204].replace("ann@example.org", "<EMAIL>")
    expected[208] = INJECTED_TEXTS[208].replace(FAKE_SECRET, "<SECRET>")
    assert {row.doc_id: row.text for row in output_rows} == expected
    assert len(output_rows) == len(expected)
    assert all(
        row.n_chars == len(row.text) and row.score == "extra" for row in output_rows
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", [203, 204]),
        ("decontamination", [204, 205]),
        ("personal_data", [203, 204, 205]),
    ],
)
def test_duplicate_rows_are_kept_or_dropped_together(spark, data_dir, name, kept):
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    duplicate_rows = result_df.where("doc_id BETWEEN 203 AND 205").collect()
    assert sorted(row.doc_id for row in duplicate_rows) == sorted(2 * kept)


def test_stages_preserve_schema_on_empty_input(spark, data_dir):
    docs_df = table(spark, DOCUMENT_SCHEMA, [])
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.collect() == []
        assert result_df.dtypes == docs_df.dtypes or name == "mixing"


@pytest.mark.parametrize(
    "query",
    [
        queries.licence_scan,
        queries.temperature_mix,
        queries.url_verdicts,
        queries.personal_data,
    ],
)
def test_expression_only_queries_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, query, capsys
):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
