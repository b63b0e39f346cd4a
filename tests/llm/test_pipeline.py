import hashlib

import pytest

import corpus_pipeline
from statloom.llm.inputs import (
    SURROGATE_KEY_CONF,
    PUBLIC_TRIAL_KEY,
    read_corpus,
    get_surrogate_key,
)
from statloom.sources.outputs import Outputs
from statloom.workspace import create_local_df
from tests.llm.corpus import CONFLICTING_COLUMNS, SCHEMA, make_edge_case_rows
from tests.support import data_dir, run_concurrently, to_pandas

pytestmark = pytest.mark.filterwarnings("ignore:.*is not set, so anyone")


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Run the pipeline on three corpora and collect the input and every stage's output for each."""
    root = tmp_path_factory.mktemp("pipeline")
    schema = ", ".join([SCHEMA, *[f"`{name}` int" for name in CONFLICTING_COLUMNS]])
    synthetic_corpora = {
        "awkward": [
            (*row, *range(len(CONFLICTING_COLUMNS))) for row in make_edge_case_rows()
        ],
        "empty": [],
    }

    def run_pipeline(name):
        input_dir = (
            str(root / name) if name in synthetic_corpora else data_dir("sf0.001")
        )
        if name in synthetic_corpora:
            create_local_df(spark, synthetic_corpora[name], schema).write.parquet(
                f"{input_dir}/documents.parquet"
            )
        corpus_pipeline.run(spark, input_dir, f"{root}/{name}-out")
        stage_outputs = [
            Outputs(spark, f"{root}/{name}-out").read(stage)
            for stage, _ in corpus_pipeline.STAGES
        ]
        return [
            to_pandas(df, "doc_id")
            for df in (read_corpus(spark, input_dir), *stage_outputs)
        ]

    return run_concurrently(run_pipeline, ["sample", *synthetic_corpora])


@pytest.mark.parametrize("name", ["sample", "awkward", "empty"])
def test_stages_preserve_columns_and_final_stage_encodes_entire_mix(runs, name):
    input_docs, *stages, encoded = runs[name].result()
    assert all(list(stage.columns) == list(input_docs.columns) for stage in stages)
    assert list(encoded.decoded_sha256) == [
        hashlib.sha256(text.encode()).hexdigest() for text in stages[-1].text
    ]
    assert (len(encoded) > 0) == (len(input_docs) > 0)


def test_every_stage_applies_its_transformation(runs):
    input_docs, language_filtered, deduplicated, pseudonymized, mixed, _ = runs[
        "sample"
    ].result()
    assert (
        len(language_filtered) > 0.98 * len(input_docs)
        and not language_filtered.text.is_unique
    )
    assert deduplicated.text.is_unique and set(deduplicated.doc_id) < set(
        language_filtered.doc_id
    )
    assert (
        list(pseudonymized.doc_id) == list(deduplicated.doc_id)
        and 0 < (pseudonymized.text != deduplicated.text).mean() < 0.2
    )
    assert (pseudonymized.n_chars == pseudonymized.text.str.len()).all()
    assert (
        set(mixed.text) < set(pseudonymized.text)
        and 1 < mixed.doc_id.value_counts().max() <= 3
    )


def test_drops_duplicates_and_texts_without_letters(runs):
    _, language_filtered, deduplicated, *_ = runs["awkward"].result()
    assert list(language_filtered.doc_id.dropna()) == [-10, 4, 5, 6, 7, 7, 8]
    assert list(deduplicated.doc_id.dropna()) == [-10, 4, 5, 6, 7]


def test_surrogate_key_falls_back_to_public_trial_key_with_warning(spark):
    with pytest.warns(UserWarning, match=SURROGATE_KEY_CONF):
        assert get_surrogate_key(spark) == PUBLIC_TRIAL_KEY
    session = spark.newSession()
    session.conf.set(SURROGATE_KEY_CONF, "made up for the test")
    assert get_surrogate_key(session) == "made up for the test"
