import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from statloom.llm import mixing
from tests.support import rows, to_pandas


def test_cyclic_weights_follow_code_point_order_with_nulls_last(table):
    docs = table(
        "source string", *[(source,) for source in ("a", None, "😀", "Z", "～", "a")]
    )
    assert dict(mixing.cyclic_weights(docs).collect()) == {
        "Z": 1,
        "a": 2,
        "～": 3,
        "😀": 1,
        None: 2,
    }


def test_word_count_splits_on_ascii_whitespace_only(texts):
    docs = texts(None, "", " a\x0bb\x0c c\xa0d\x1ce f\r\n")
    assert rows(docs.select("doc_id", mixing.word_count("text"))) == [
        (0, 0),
        (1, 0),
        (2, 3),
    ]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, table):
    """Of 20,000 words, source a is capped at 300 first; b hits its 6,000 cap only after a's excess is redistributed."""
    source_expr = "if(id < 100, 'a', if(id < 2100, 'b', if(id < 7100, 'c', if(id < 19000, null, 'e'))))"
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", f"{source_expr} AS source", "'word' AS text"
    )
    weights = table(
        "source string, weight double",
        ("a", 1.0),
        ("b", 1.0),
        ("c", 1.0),
        (None, 1.0),
        ("absent", 5.0),
    )
    plan = mixing.plan_mix(docs, weights)
    actual = to_pandas(
        plan.selectExpr(
            "nvl(document.source, 'none') AS source", "target", "rate", "copies"
        )
    )
    targets = {"a": 300, "b": 6000, "c": 6850, "none": 6850, "e": 0}
    assert actual.groupby("source").target.max().to_dict() == pytest.approx(targets)
    assert actual.groupby("source").copies.sum().to_dict() == pytest.approx(
        targets, rel=0.03
    )
    assert ((actual.copies - actual.rate).abs() < 1).all() and actual.copies.max() == 3
    assert rows(mixing.replicate_documents(plan)) == rows(
        mixing.replicate_documents(mixing.plan_mix(docs.repartition(3), weights))
    )
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning",
        plan._jdf.queryExecution().executedPlan().toString(),
    )


def test_resamples_only_sources_outside_tolerance(spark):
    """Each source's target is half its word count. Four documents hold nearly all the words of each small source."""
    source_expr = "if(id < 480, string(id % 20), 'large') AS source"
    size_expr = "if(id < 80, 1000, 1) AS words"
    docs = spark.range(20_480).selectExpr("id AS doc_id", source_expr, size_expr)
    weights = docs.groupBy("source").agg(F.sum("words").alias("weight"))

    def compute_plan_and_error(tolerance):
        plan = mixing.plan_mix(
            docs, weights, F.col("words"), budget=0.5, tolerance=tolerance
        )
        plan_pdf = to_pandas(
            plan.selectExpr("document.*", "copies", "size * copies / target AS share"),
            "doc_id",
        )
        return plan_pdf, (plan_pdf.groupby("source").share.sum() - 1).abs()

    (initial, initial_error), (final, final_error) = compute_plan_and_error(
        None
    ), compute_plan_and_error(0.05)
    assert (
        initial_error.max() > 0.4
        and final_error.max() <= 0.05
        and initial_error["large"] <= 0.05
    )
    assert (
        (initial.copies != final.copies).groupby(initial.source).any()
        == (initial_error > 0.05)
    ).all()


def test_replicates_edge_case_rows_unchanged_according_to_plan(awkward):
    plan = mixing.plan_mix(awkward, mixing.cyclic_weights(awkward))
    plan_rows = plan.collect()
    assert len(plan_rows) == awkward.count() and {
        row.size for row in plan_rows if row.document.doc_id in (1, 2, 3)
    } == {0}
    expected = Counter(
        tuple(row.document) for row in plan_rows for _ in range(row.copies)
    )
    assert Counter(rows(mixing.replicate_documents(plan))) == expected


def test_mix_is_empty_when_input_has_no_words(empty, awkward):
    for docs in (empty, awkward.where("doc_id in (1, 2, 3)")):
        assert (
            rows(
                mixing.replicate_documents(
                    mixing.plan_mix(docs, mixing.cyclic_weights(docs))
                )
            )
            == []
        )
