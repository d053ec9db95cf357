"""The filtered-view export writes a CSV that reads back unchanged."""

from __future__ import annotations

from sitescope import jobs
from sitescope.plans import reporting


def test_export_round_trip(spark, sf001):
    back = jobs.filtered_export(spark, sf001)
    assert back.columns == [h for _, h in reporting.EXPORT_HEADERS]
    direct = reporting.export_table(jobs.explore_filter(spark, sf001))
    assert back.count() == direct.count()
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0
