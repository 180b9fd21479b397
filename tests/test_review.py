"""Report changes between two builds, against a brute-force comparison."""

from __future__ import annotations

import collections
import math

from jobsift.plans import review
from jobsift.plans.events import merge_events
from jobsift.sources.tables import read_events, read_postings


def _key(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def _brute_diff(before, after, keys):
    cols = [c for c in before.columns if c != "id"]
    old = [tuple(_key(v) for v in r) for r in before.select(*cols).collect()]
    new = [tuple(_key(v) for v in r) for r in after.select(*cols).collect()]
    if not keys:
        o, n = collections.Counter(old), collections.Counter(new)
        return sum((n - o).values()), sum((o - n).values()), 0
    idx = [cols.index(k) for k in keys]
    om = {tuple(r[i] for i in idx): r for r in old}
    nm = {tuple(r[i] for i in idx): r for r in new}
    changed = sum(1 for k in om.keys() & nm.keys() if om[k] != nm[k])
    return len(nm.keys() - om.keys()), len(om.keys() - nm.keys()), changed


def test_changes_after_merge_brute_force(spark, data_root):
    data_dir = f"{data_root}/odd"
    postings, demo, ev = (read_postings(spark, data_dir, "all"), read_postings(spark, data_dir, "demo"), read_events(spark, data_dir))
    got = {r.table_name: (r.added, r.removed, r.changed) for r in review.report_changes_after_merge(postings, demo, ev).collect()}
    before = review._reports_from(postings, demo)
    after = review._reports_from(merge_events(postings, ev), demo)
    for table in got:
        assert got[table] == _brute_diff(before[table], after[table], review.REPORT_KEYS.get(table)), table
    assert got["bigdata"] == (0, 0, 0)
    assert any(sum(v) > 0 for v in got.values())
