from pathlib import Path

import pytest

from tablecraft.catalog import JOBS
from tablecraft.cli import main
from tablecraft.sources.editions import publish
from tests.support import get_current_version


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"- `{name}`: " not in readme] == []


def test_run_applies_options_and_publishes_result(spark, awkward_dir, tmp_path):
    main(
        [
            "run",
            "car_spot_check_sample",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--set",
            "size=2",
        ]
    )
    assert (
        get_current_version(spark, tmp_path, "results/car_spot_check_sample")
        .read_table("rows")
        .count()
        == 2
    )


def test_run_rejects_unknown_option_and_lists_valid_options(capsys):
    with pytest.raises(SystemExit):
        main(["run", "car_spot_check_sample", "tables", "--set", "rows=2"])
    assert "size, seed" in capsys.readouterr().err


def test_current_prints_latest_complete_version_dir(spark, tmp_path, capsys):
    for _ in range(2):
        with publish(spark, str(tmp_path), "report"):
            pass
    (tmp_path / "report/00000003-run").mkdir()
    main(["current", str(tmp_path), "report"])
    assert capsys.readouterr().out == f"{tmp_path}/report/00000002-run\n"
    with pytest.raises(SystemExit):
        main(["current", str(tmp_path), "absent"])
