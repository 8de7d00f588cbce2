"""The preview of release dates shows values of the silver table."""

from groovelake import jobs


def test_preview_shows_ten_silver_release_dates(spark, small_dir):
    shown = jobs.release_date_preview(spark, small_dir)
    silver = {r.release_date for r in jobs.silver_tracks(spark, small_dir).select("release_date").distinct().collect()}
    assert shown.columns == ["release_date"]
    values = [r.release_date for r in shown.collect()]
    assert len(values) == 10 and set(values) <= silver
