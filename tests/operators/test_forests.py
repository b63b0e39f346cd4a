import numpy as np
import pytest

from statloom.operators import evaluation
from tests.support import rows, to_pandas

FEATURES = ["signal", "noise", "flat"]


@pytest.fixture
def planted(spark):
    return spark.range(900).selectExpr(
        "id",
        "if(id % 97 = 0, null, element_at(array('low', 'mid', 'top'), int(id % 30 div 10) + 1)) as class",
        "nullif(id % 30, 0) as signal",
        "pmod(xxhash64(id), 100) as noise",
        "1 as flat",
    )


def test_metrics_include_classes_only_in_labels_or_only_in_predictions(table):
    df = table(
        "truth string, model string", ("a", "a"), ("a", "c"), ("b", "a"), (None, "d")
    )
    matrix = rows(evaluation.confusion_matrix(df, "truth", "model"))
    assert len(matrix) == 9 and [cell for cell in matrix if cell[2]] == [
        ("a", "a", 1),
        ("a", "c", 1),
        ("b", "a", 1),
    ]
    assert rows(evaluation.compare_accuracy(df, "truth", ["model"])) == [
        ("majority", 3, 2 / 3),
        ("model", 3, 1 / 3),
    ]
    report = evaluation.classification_report(df, "truth", ["model"]).where(
        "model = 'model'"
    )
    assert rows(report, "kind", "class_name", "support", "f1_score") == [
        ("class", "a", 2, 0.5),
        ("class", "b", 1, 0.0),
        ("class", "c", 0, 0.0),
        ("macro", "all", 3, pytest.approx(1 / 6)),
        ("weighted", "all", 3, pytest.approx(1 / 3)),
    ]
