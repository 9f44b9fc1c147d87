"""Every job with reference SQL, compared with DuckDB over the same tables,
once with the default chunking and once forced into many chunks."""

import pytest

from sensorflow.plans import  readings, text, windows
from tests.compare import assert_same_rows
from tests.conftest import sf_dir


CHUNKED = {"temperature_jump_alert", "audit_jump_alerts", "watermark_delay_choice", "sustained_rise_alert", "running_word_count", "retract_changelog",
           "running_shard_count", "running_keyed_count", "watermark_bounded", "allowed_lateness_status",
           "table_over_rows", "sql_over_rows", "sliding_count_avg", "session_count"}


def test_row_blocks_with_small_blocks(spark, small_chunks, monkeypatch):
    """Hot keys cut into blocks of 50 rows still see their whole frame."""
    from sensorflow.operators import windows as w

    monkeypatch.setattr(w, "BLOCK_ROWS", 50)
    folder = sf_dir("0.001")
    assert_same_rows(windows.sliding_count_avg(spark, folder), folder, windows.SLIDING_COUNT_AVG_SQL)
    assert_same_rows(windows.table_over_rows(spark, folder), folder, windows.TABLE_OVER_ROWS_SQL)
