"""Small raw tables built by the tests. All values are made up for the tests."""

from __future__ import annotations

from groovelake.sources.feeds import ARTIST_COLUMNS, TRACK_COLUMNS, normalize_raw

# Columns not given a value below hold these constants.
TRACK_DEFAULTS = {
    "name": "Song", "artists": "['A']", "id_artists": "['a1']", "duration_ms": "180000",
    "danceability": "0.5", "energy": "0.5", "valence": "0.5", "tempo": "120", "key": "0",
    "loudness": "0", "mode": "0", "speechiness": "0", "acousticness": "0", "liveness": "0",
    "time_signature": "0",
}

# id, release_date, popularity, explicit, instrumentalness; empty means NULL.
GOLDEN_TRACKS = """
t01,1919-12-31,50,0,0.5
t02,1920,20,0,0.2
t03,1929-12,21,1,0.21
t04,1925-06-15,40,0,0.4
t05,1990-01-01,60,1,0.6
t06,1999,80,1,0.8
t07,1995-07,,0,
t08,2020-02-29,90,,0.81
t09,2021,91,,0.0
t10,unknown,10,0,0.1
t11,,10,0,0.1
t12,1999-1-5,10,0,0.1
t13,2021-02-30,10,0,0.1
t14,2001,n/a,0,0.1
"""


def track_rows(rows: list[dict], file_id: int = 1) -> list[tuple]:
    out = []
    for i, given in enumerate(rows):
        rec = {**TRACK_DEFAULTS, **given}
        out.append(tuple(rec.get(c) for c in TRACK_COLUMNS) + (file_id, i + 2))
    return out


def raw_tracks_df(spark, rows: list[dict], file_id: int = 1):
    schema = ", ".join(f"{c} string" for c in TRACK_COLUMNS) + ", file_id bigint, line_no bigint"
    return normalize_raw(spark.createDataFrame(track_rows(rows, file_id), schema), TRACK_COLUMNS)


def golden_rows() -> list[dict]:
    rows = []
    for line in GOLDEN_TRACKS.strip().splitlines():
        tid, rd, pop, exp, ins = line.split(",")
        rows.append({"id": tid, "release_date": rd or None, "popularity": pop or None,
                     "explicit": exp or None, "instrumentalness": ins or None})
    return rows


def raw_artists_df(spark, rows: list[dict], file_id: int = 9):
    schema = ", ".join(f"{c} string" for c in ARTIST_COLUMNS) + ", file_id bigint, line_no bigint"
    data = [tuple(r.get(c) for c in ARTIST_COLUMNS) + (file_id, i + 2) for i, r in enumerate(rows)]
    return normalize_raw(spark.createDataFrame(data, schema), ARTIST_COLUMNS)
