import random

from cadence.operators.clean import clean_plays
from cadence.plans.returning import DAY, WEEK, predict_returning
from tests.rows import events_df, play

LATEST = 20_000 * DAY


def test_regular_listeners_are_expected_back(spark, scratch):
    # Invented listeners: the even ones play every other day, the odd ones stopped at some time.
    rng = random.Random(3)
    lines, earlier, back = [], set(), set()
    for user in range(1, 121):
        stop = 0 if user % 2 == 0 else rng.randrange(1, 28) * DAY
        for day in range(0, 28, 2):
            ts = LATEST - day * DAY - rng.randrange(DAY // 2)
            if LATEST - ts >= stop:
                lines.append(play(ts, user=str(user)))
                (earlier if LATEST - ts >= WEEK else back).add(user)
    lines += [play(LATEST, user="500"), play(LATEST - 9 * DAY, user=""), play(LATEST - 20 * DAY, user="anon-1")]
    found = {r.user_id: r.probability for r in predict_returning(clean_plays(events_df(spark, lines)), f"{scratch}/out").collect()}
    assert set(found) == earlier and all(0 <= p <= 1 for p in found.values())
    report = spark.read.parquet(f"{scratch}/out/report").first()
    share = len(earlier & back) / len(earlier)
    error = sum((p - (user in back)) ** 2 for user, p in found.items()) / len(found)
    assert report.users == len(earlier) and abs(report.same_for_all - share * (1 - share)) < 1e-9 and abs(report.error - error) < 1e-9
    assert error < 0.8 * share * (1 - share)


def test_no_week_to_learn_from(spark, scratch):
    few = clean_plays(events_df(spark, [play(LATEST), play(LATEST - 8 * DAY, user="2")]))
    assert [tuple(r) for r in predict_returning(few, f"{scratch}/few").collect()] == [(2, 0.5)]
    assert predict_returning(few.limit(0), f"{scratch}/none").count() == 0
