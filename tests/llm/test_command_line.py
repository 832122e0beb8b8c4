import pytest

from skyledger.llm.__main__ import main
from skyledger.llm.queries import QUERIES
from skyledger.sources.tables import read_table


def test_writes_result_to_output_dir(spark, small_tables, tmp_path):
    main(["license_scan", small_tables, str(tmp_path / "out")])
    assert (
        spark.read.parquet(str(tmp_path / "out")).count()
        == read_table(spark, small_tables, "documents").count()
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__doc__ in help_text for query in QUERIES)
