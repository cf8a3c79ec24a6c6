"""Counting missing runs must agree with listing them, whatever the times look like."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from archive import MiniArchive, local_epoch, trip, trip_update
from headway.plans import jobs

NY = "America/New_York"


@pytest.fixture(scope="module")
def messy(spark, tmp_path_factory):
    """Two versions of made-up runs, some with times that stand still, run backwards or are missing."""
    draw = random.Random(5)
    a = MiniArchive(tmp_path_factory.mktemp("messy"))
    noon = local_epoch(NY, 2024, 3, 20, 12)
    for n, digest in enumerate(("aaaaaa", "bbbbbb"), start=1):
        a.version(digest, NY, dt.datetime(2024, 3, n), n).service(digest, "all", "mo,tu,we,th,fr,sa,su", "20240318", "20240322")
        for t in range(40):
            at, stops = 12 * 3600 + draw.randrange(-3600, 3600), []
            for seq in range(draw.randrange(1, 6)):
                arrival = at + draw.choice([60, 600, 2400, -90])
                at = arrival + draw.choice([0, 0, 30, 1500, -120])
                texts = [f"{s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d}" for s in (arrival, at)]
                stops.append((f"S{seq}", seq, *draw.choice([texts, texts, [None, texts[1]], [texts[0], None], [None, None]])))
            a.trip(digest, f"t{t}", draw.choice("RQ"), "all", stops)
    for n in range(60):
        start = noon + draw.randrange(-4000, 9000)
        ends = [start + draw.choice([-100, 0, 1, 60, 900, 1800, 100_000]) for _ in "RQ"]
        seen = [trip_update(f"e{t}", trip(f"t{t}", draw.choice("RQ"), "20240320"), []) for t in draw.sample(range(45), 8)]
        a.snapshot("f", n, noon, seen, periods=[("R", start, ends[0]), ("Q", draw.choice([start, 1]), draw.choice([ends[1], 1 << 61]))])
    return a.write(spark)


def test_missing_runs_are_not_shuffled(spark, messy):
    """Snapshots times runs is far more than either, so what joins the two must be the last thing to be moved."""
    for job in (jobs.runs_in_period, jobs.missing_runs, jobs.canceled_entities):
        found = job(spark, messy)
        plan = found._jdf.queryExecution().executedPlan().toString()
        above = plan[:plan.index("Join")]
        assert "Exchange" not in above and "Window" not in above
