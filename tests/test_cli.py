import pytest

from daybook.cli import main
from daybook.jobs import JOBS
from daybook.sources.stored import StoredTable
from tests.tables import row_multiset, version, write_tables


def test_passes_options_to_job_and_saves_result(spark, tmp_path):
    exams = [{"region": "eu", "id": 1, "year": "2020", "month": "4", "day": "19"}]
    source = write_tables(tmp_path, profile_versions=[version(exam_id=1)], exams=exams)
    result_path = str(tmp_path / "result")
    options = ["--run-date", "2020-01-03", "--rules", "count_last_day_exams"]
    assert (
        main(["status_daily", source, *options, "--save-result", result_path], spark)
        == 0
    )
    assert row_multiset(spark.read.parquet(result_path).select("status")) == {
        ("M2",): 3
    }


def test_compaction_preserves_partition_layout(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["part"])
    for _ in range(2):
        table.put(spark.range(4).selectExpr("id", "id % 2 AS part"), ["id"])
    assert main(["compact", str(tmp_path)], spark) == 0
    (write_id,) = table.current().writes
    assert (
        table.read().count() == 4
        and (tmp_path / f"data/write_id={write_id}/part=1").exists()
    )


@pytest.mark.parametrize("arguments", [[], *([name] for name in JOBS)], ids=str)
def test_every_job_has_help(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*arguments, "--help"])
    assert "usage: daybook" in capsys.readouterr().out
