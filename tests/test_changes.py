"""The change feed's repaired keys and the history of verdicts, against plain loops. All rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from sitescope import jobs
from sitescope.plans import changes
from sitescope.plans.context import Run
from sitescope.sources import store
from sitescope.sources.schemas import DEMOGRAPHIC_UPDATES

KEY = "census_block_group"
AREAS = ["060750101001", "060750101002", "010010001001", "360610001001", " 11111111111", "360610009999"]
START = datetime(2025, 1, 1)


def made_updates(n: int, keys: list[str], seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        at = START + timedelta(hours=6 * rnd.randrange(60))
        measures = (rnd.choice([0, None, 900, 900, 900]), rnd.choice([501, 500, 700, None]), rnd.choice([75_001, 75_000, 600_000, None]), rnd.choice([301, 300, 900]))
        rows.append((i, rnd.choice(keys), *measures, at, at, "made-up.parquet"))
    return rows + rows[: n // 4]


def test_every_change_is_staged_or_quarantined(spark):
    damaged = ["60750101001", " 060750101001", " 60750101002 ", "10010001001\n", "999999999999", "11111111111", "", "٦0750101001", "0607 50101001"]
    rows = made_updates(120, AREAS + damaged, 1)
    areas = spark.createDataFrame([(a,) for a in AREAS * 2], f"{KEY} string")
    resolved = changes.resolve_updates(spark.createDataFrame(rows, DEMOGRAPHIC_UPDATES), areas)
    staged = {r.change_id: r for r in changes.staged_updates(resolved).collect()}
    left = [r for r in resolved.where("known_key is null").collect()]
    known, unknown = {}, {}
    for row in rows:
        key = row[1]
        if key not in AREAS:
            key = key.strip()
            key = "0" + key if len(key) == 11 and all(c in "0123456789" for c in key) else key
        (known if key in AREAS else unknown)[row[0]] = (key, key != row[1], *row[2:])
    assert {i: (r[KEY], r.key_repaired, *r[3:]) for i, r in staged.items()} == known
    assert sorted(r.change_id for r in left) == sorted(unknown)
    assert all(r[KEY] == dict((x[0], x[1]) for x in rows)[r.change_id] for r in left)


def verdicts(measures, inner, outer):
    total, cohort, income, employed = measures
    if not total or total <= 0:
        return None, None
    demand = (4000 * (cohort or 0) + 3 * (income or 0) + 3000 * (employed or 0)) / 10000
    if demand >= 450 and inner <= 2:
        tier = "High Opportunity"
    elif (demand >= 350 and inner <= 5) or (demand >= 550 and inner <= 8):
        tier = "Medium Opportunity"
    else:
        tier = "Saturated" if inner >= 15 else "Low Priority"
    high = (cohort or 0) > 500 and (income or 0) > 75_000 and (employed or 0) > 300
    return tier, high and inner == 0 and outer <= 1


def test_history_equals_a_replay_of_the_feed(spark):
    updates = made_updates(400, AREAS[:3] + [" " + AREAS[0]], 2)
    census = {AREAS[0]: (900, 700, 80_000, 400), AREAS[1]: (0, 0, None, 0), AREAS[3]: (10, 5, None, None)}
    counts = {AREAS[0]: (0, 1), AREAS[2]: (0, 0), AREAS[3]: (15, 20)}
    history = changes.tier_history(
        spark.createDataFrame([(a,) for a in AREAS * 2], f"{KEY} string"),
        spark.createDataFrame([(k, *v) for k, v in census.items()], f"{KEY} string, total_population long, pop_age_18_54 long, median_household_income long, employed_population long"),
        spark.createDataFrame(updates, DEMOGRAPHIC_UPDATES),
        spark.createDataFrame([(k, *v) for k, v in counts.items()], f"{KEY} string, within_0 long, within_1 long"),
    )
    expected = []
    for area in AREAS:
        latest = {}
        for row in sorted(updates):
            if row[1] == area:
                latest[row[6]] = row[2:6]
        steps = [(None, census.get(area, (None,) * 4)), *sorted(latest.items())]
        states = [(at, verdicts(m, *counts.get(area, (0, 0)))) for at, m in steps]
        kept = [s for i, s in enumerate(states) if not i or s[1] != states[i - 1][1]]
        expected += [(area, i + 1, at, kept[i + 1][0] if i + 1 < len(kept) else None, *state) for i, (at, state) in enumerate(kept)]
    assert len(expected) > 100
    assert sorted(map(tuple, history.collect()), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_jobs_store_their_tables(spark, sf0001):
    run = Run.of(spark, sf0001)
    staged = jobs.staged_updates(spark, sf0001)
    quarantined = store.read_table(spark, run.root, "update_quarantine")
    changes_given = run.src.demographic_updates(["change_id"]).distinct()
    assert sorted(staged.select("change_id").union(quarantined.select("change_id")).collect()) == sorted(changes_given.collect())
    history = jobs.tier_history(spark, sf0001)
    areas = run.src.block_groups([KEY]).distinct().count()
    assert history.where("valid_from is null and period = 1").count() == history.where("valid_to is null").count() == areas
