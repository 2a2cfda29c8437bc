import json
import os

import pytest
from pyspark.sql import functions as F
from estate_analytics.sources.files import read_snapshot, write_snapshot
from estate_analytics.sources.tables import load_tables

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_failed_snapshot_leaves_the_version_before(spark, tmp_path):
    path, rows = str(tmp_path / "table"), spark.range(5)
    assert read_snapshot(spark, path, "id long").count() == 0
    write_snapshot(rows, path)
    for mode in ("overwrite", "append"):
        with pytest.raises(Exception, match="stopped half-way"):
            broken = F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stopped half-way")).cast("long"))
            write_snapshot(spark.range(0, 100, 1, 10).select(broken.alias("id")), path, mode)
        assert read_snapshot(spark, path, "id long").count() == 5
    write_snapshot(rows, path, "append")
    assert read_snapshot(spark, path, "id long").count() == 10
    write_snapshot(rows.limit(2), path)
    assert read_snapshot(spark, path, "id long").count() == 2
