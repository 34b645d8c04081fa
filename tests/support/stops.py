"""Inject a failure at a chosen write to simulate a machine crash."""

from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from songmart.storage.versions import SUCCESS_MARKER_OPTION


@contextmanager
def stopping_at(table: str):
    """Fail the write to `table` and expect the enclosed block to raise.

    The failure occurs after the data files are written but before the commit.
    """
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer, path, **options):
        if f"/{table}/" not in f"{path}/":
            return original_write(writer, path, **options)
        writer.option(SUCCESS_MARKER_OPTION, False)
        original_write(writer, path, **options)
        raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
