import pytest

from statloom.cli import main
from statloom.sources.outputs import Outputs
from tests.support import data_dir, rows


def test_list_describes_jobs_and_queries(capsys):
    main(["list"])
    lines = [line.split(maxsplit=2) for line in capsys.readouterr().out.splitlines()]
    assert {("job", "save_panel"), ("query", "tfidf")} <= {
        (kind, name) for kind, name, _ in lines
    }


def test_query_applies_parameters_and_saves_output(spark, tmp_path):
    main(["query", "histograms", data_dir("sf0.001"), str(tmp_path), "--set", "bins=3"])
    assert Outputs(spark, str(tmp_path)).read("histograms").count() == 7 * 3


def test_job_accepts_json_and_string_parameters(spark, tmp_path):
    options = ["--set", "cs=[1]", "--set", "rank_by=log_loss"]
    main(["job", "compare_penalties", data_dir("sf0.001"), str(tmp_path), *options])
    assert rows(Outputs(spark, str(tmp_path)).read("penalties"), "c", "best") == [
        (1.0, True)
    ]


def test_unknown_parameter_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["query", "histograms", "anywhere", "--set", "bin=3"])
    assert "unexpected keyword argument 'bin'" in capsys.readouterr().err


def test_list_parameter_accepts_single_value(spark, tmp_path):
    main(
        [
            "job",
            "narrow_tables",
            data_dir("sf0.001"),
            str(tmp_path),
            "--set",
            "tables=labels",
        ]
    )
    assert set(
        rows(Outputs(spark, str(tmp_path)).read("narrow_types"), "table_name")
    ) == {("labels",)}


def test_missing_input_is_reported_without_traceback(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["job", "model_cash_flows", str(tmp_path), str(tmp_path)])
    assert "no complete output called panel" in capsys.readouterr().err


def test_unsupported_file_format_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="xlsx"):
        main(
            [
                "job",
                "count_logins",
                data_dir("sf0.001"),
                str(tmp_path),
                "--set",
                "file_format=xlsx",
            ]
        )
