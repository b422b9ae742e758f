import pytest

from tests.helpers import read_records
from viatico.llm.__main__ import main


def test_runs_query_and_writes_output(spark, sample_dir, tmp_path):
    main(
        [
            "url_verdicts",
            "--data",
            sample_dir,
            "--out",
            str(tmp_path / "verdicts.parquet"),
        ]
    )
    assert len(read_records(tmp_path, "verdicts")) == len(
        read_records(sample_dir, "pages")
    )


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "85%" in capsys.readouterr().out
