"""The store of events by day, and plays loaded late, against rows worked out by hand."""

import os
from datetime import date

import pytest

from cadence.operators.clean import clean_plays
from cadence.plans.event_store import add_events, events_by_day, read_events
from cadence.plans.keyed import keyed_artists, keyed_songplays, keyed_songs
from tests.rows import events_df, play, song

NOON = 1541419200000  # 2018-11-05 12:00 UTC
DAY = 86_400_000


def log(day):
    return f"log_data/2018/11/2018-11-{day:02d}-events.json"


def test_files_in_any_order_give_the_same_store(spark, scratch):
    fifth = [play(NOON, log_file=log(5)), play(NOON, log_file=log(5)), play(NOON + 1, log_file=log(5), page="Home")]
    sixth = [play(NOON, log_file=log(6)), play(NOON + 2, log_file=log(6)), play(NOON + DAY, log_file=log(6), agent=None)]
    again = [play(NOON + 2, log_file="log_data/undated.json")]
    day5, day6 = date(2018, 11, 5), date(2018, 11, 6)
    for name, loads, late in [("once", [fifth + sixth], 1), ("parts", [fifth, sixth, fifth], 1), ("back", [sixth, fifth], 1),
                              ("undated", [sixth, again, fifth], 0)]:
        path = os.path.join(scratch, name)
        for lines in loads:
            add_events(events_df(spark, lines), path)
        got = [tuple(r) for r in events_by_day(read_events(spark, path)).orderBy("event_date").collect()]
        assert got == [(day5, 3, 2, late), (day6, 1, 1, 0)], name


def files_by_day(spark, path):
    found = {}
    for name in read_events(spark, path).inputFiles():
        found.setdefault(name.split("/")[-2], []).append(name)
    return found


def test_only_touched_dates_are_rewritten(spark, scratch):
    path = os.path.join(scratch, "store")
    add_events(events_df(spark, [play(NOON), play(NOON + DAY)]), path)
    before = files_by_day(spark, path)
    add_events(events_df(spark, [play(NOON + 5)]), path)
    add_events(events_df(spark, []), path)
    after = files_by_day(spark, path)
    assert set(after) == {"event_date=2018-11-05", "event_date=2018-11-06"}
    assert after["event_date=2018-11-06"] == before["event_date=2018-11-06"]
    assert after["event_date=2018-11-05"] != before["event_date=2018-11-05"]
    assert read_events(spark, path).count() == 3
