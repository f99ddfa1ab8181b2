"""The view model against a penalised least-squares fit of all rows at once."""

import os
from datetime import datetime

import numpy as np
import pytest

from tests.conftest import data_dir
from tests.test_comparisons import _published
from vidlake.functions import duration_seconds
from vidlake.operators.drivers import view_drivers
from vidlake.operators.snapshots import latest_rows
from vidlake.sources.tables import landing


def direct_effects(land):
    rows = latest_rows(land).where("duration like 'PT%'").withColumn("length", duration_seconds("duration")).collect()
    rows = [(r, _published(r.publishedAt)) for r in rows if r.viewCount and r.viewCount.isascii() and r.viewCount.isdigit()]
    rows = [(r, at) for r, at in rows if isinstance(at, datetime)]
    terms = [("age", 0), ("length", 0), *sorted({("weekday", at.isoweekday()) for _, at in rows}), *sorted({("hour", at.hour) for _, at in rows})]
    channels = sorted({str(r.channel_id) for r, _ in rows})
    x = np.zeros((len(rows), len(terms) + len(channels)))
    for i, (r, at) in enumerate(rows):
        x[i, :2] = np.log1p(max(0, (r.snapshot_date - at.date()).days)), np.log1p(r.length)
        for term in (("weekday", at.isoweekday()), ("hour", at.hour)):
            x[i, terms.index(term)] = 1
        x[i, len(terms) + channels.index(str(r.channel_id))] = 1
    y = np.array([np.log1p(int(r.viewCount)) for r, _ in rows])
    penalty = np.eye(len(terms), x.shape[1])
    effects = np.linalg.lstsq(np.vstack([x, penalty]), np.append(y, np.zeros(len(terms))), rcond=None)[0]
    return {term: (effects[k], int(x[:, k].sum()) if k > 1 else len(rows)) for k, term in enumerate(terms)}


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_effects_equal_a_direct_fit(spark, source):
    land = landing(spark, os.path.join(data_dir(), source))
    want = direct_effects(land)
    found = {(r.factor, r.level): (r.effect, r.videos) for r in view_drivers(land).collect()}
    assert found.keys() == want.keys() and len(found) > 15
    for term, (effect, videos) in want.items():
        assert found[term] == (pytest.approx(effect, abs=1e-6), videos)


def test_no_videos_give_no_effects(spark):
    assert view_drivers(landing(spark, os.path.join(data_dir(), "odd")).limit(0)).count() == 0
