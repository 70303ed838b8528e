"""Steps that run in every micro-batch must not broadcast data that grows with stream history."""

from filmloom.sources.text_files import list_files
from tests.rows import write_files
from tests.support import assert_same_rows


def test_file_listing_is_not_broadcast(spark, tmp_path, capsys):
    lengths_df = list_files(spark, write_files(tmp_path, {"a": "", "b": "[]"})).select(
        "length"
    )
    assert_same_rows(lengths_df, [(0,), (2,)])
    lengths_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
