"""Jobs compared with their SQL statements over the same stored tables."""

import pytest
from estate_analytics.plans import changes, intake, rollups
from estate_analytics.sources import tables


def test_refresh_with_every_unit_touched_equals_full_recompute(spark, sf_mid):
    t = tables.load_tables(spark, sf_mid)
    every = rollups.refresh_touched_units(t, t.units.select("id"))
    full = rollups.unit_progress_capped(t).select("unit_id", "progress_pct")
    assert sorted(tuple(r)[:2] for r in every.collect()) == sorted(tuple(r) for r in full.collect())
