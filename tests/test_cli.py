import pytest

from reelwise.cli import build_parser, main
from reelwise.jobs import JOBS


def test_every_job_has_a_command_and_a_description():
    parser = build_parser()
    for name, job in JOBS.items():
        assert job.__doc__
        assert parser.parse_args([name, "--output", "anywhere"]).job == name


def test_missing_table_is_reported_without_traceback(spark, tmp_path, output, capsys):
    assert main(["trending_scores", "--input", str(tmp_path), "--output", output]) == 1
    assert "input table train_views is missing" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments",
    [[], ["--input", "x", "--clusters", "0"], ["--table", "views=x"], ["--table", "x"]],
)
def test_invalid_options_are_rejected(arguments):
    with pytest.raises(SystemExit):
        main(["persona_features", "--output", "anywhere", *arguments])
