"""Within-radius search and track sections against brute force on built points."""

import math
import random

from railspark.operators import proximity


def hav_m(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 6371000.0 * 2 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def _points(spark, pts):
    rows = [(n, None if la is None else repr(la), None if lo is None else repr(lo)) for n, la, lo in pts]
    return spark.createDataFrame(rows, "number bigint, lat string, lon string")


def _cluster(rng, lat, lon, n, spread):
    out = []
    for _ in range(n):
        la = max(-90.0, min(90.0, lat + rng.uniform(-spread, spread)))
        lo = lon + rng.uniform(-spread, spread)
        lo = lo - 360.0 if lo > 180.0 else lo + 360.0 if lo < -180.0 else lo
        out.append((la, lo))
    return out


def test_nearest_within_radius_matches_brute_force(spark):
    rng = random.Random(7)
    centres = [
        (-22.0, 119.0), (0.0, 179.9998), (0.0, -179.9998), (89.9999, 10.0), (-89.99995, 0.0), (89.9993, 40.0),
        (60.0, 5.0),
    ]
    pts = []
    for c in centres:
        pts += _cluster(rng, c[0], c[1], 40, 0.0006)
    points = [(i + 1, la, lo) for i, (la, lo) in enumerate(pts)] + [(999, None, 1.0), (998, 95.0, 1.0)]
    # Two points at one place: the smaller number wins a tie.
    points += [(2000, pts[0][0], pts[0][1])]
    reads = []
    for c in centres:
        reads += _cluster(rng, c[0], c[1], 60, 0.0008)
    rdf = spark.createDataFrame(
        [(f"r{i}", i, repr(la), repr(lo)) for i, (la, lo) in enumerate(reads)] + [("bad", 0, "x", "1")],
        "source_file string, line_no long, latitude string, longitude string",
    )
    got = {r.source_file: (r.number, r.distance_m) for r in proximity.nearest_within(rdf, _points(spark, points), 25.0).collect()}
    assert "bad" not in got
    usable = [(n, la, lo) for n, la, lo in points if la is not None and abs(la) <= 90]
    for i, rd in enumerate(reads):
        best = min(((hav_m(rd, (la, lo)), n) for n, la, lo in usable), default=None)
        want = best[1] if best and best[0] <= 25.0 else None
        assert got[f"r{i}"][0] == want, (i, rd, best, got[f"r{i}"])


def test_sections_match_union_find(spark):
    rng = random.Random(3)
    pts = []
    # A chain of points about 11 m apart, a far single point, a junction
    # surveyed twice, points across the antimeridian, and a dense knot.
    for i in range(60):
        pts.append((-22.0 + i * 0.0001, 119.0))
    pts.append((-21.0, 119.0))
    pts.append(pts[10])
    pts.append(pts[10])
    pts += [(0.0, 179.99995), (0.0, -179.99995), (0.0, -179.9997)]
    pts += _cluster(rng, 10.0, 10.0, 25, 0.0002)
    points = [(100 + 3 * i, la, lo) for i, (la, lo) in enumerate(pts)]
    got = {r.number: r.section for r in proximity.track_sections(_points(spark, points), 20.0).collect()}
    parent = {n: n for n, _, _ in points}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in points:
        for b in points:
            if a[0] < b[0] and hav_m(a[1:], b[1:]) <= 20.0:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    roots = {}
    for n, _, _ in points:
        roots.setdefault(find(n), []).append(n)
    want = {n: min(members) for members in roots.values() for n in members}
    assert got == want


def test_sections_of_the_survey_lookup(spark):
    import os

    from railspark.plans import jobs
    from railspark.session import table

    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    got = {r.number: r.section for r in jobs.survey_sections(spark, data_dir).collect()}
    pts = []
    for row in table(spark, data_dir, "track_points").collect():
        try:
            la, lo = float(row.lat), float(row.lon)
        except (TypeError, ValueError):
            continue
        if math.isfinite(la) and math.isfinite(lo) and abs(la) <= 90 and abs(lo) <= 180:
            pts.append((row.number, la, lo))
    parent = {n: n for n, _, _ in pts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in pts:
        for b in pts:
            if a[0] < b[0] and hav_m(a[1:], b[1:]) <= 20.0:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n, _, _ in pts:
        groups.setdefault(find(n), []).append(n)
    assert got == {n: min(g) for g in groups.values() for n in g}


def test_crowded_yard_gives_few_edges(spark):
    """A thousand positions within one link distance are connected without an edge per pair."""
    rows = [(i, str(-22 + (i % 40) * 2e-6), str(119 + (i // 40) * 2e-6)) for i in range(1, 1001)]
    points = spark.createDataFrame(rows, "number bigint, lat string, lon string")
    assert proximity.link_edges(points, 20.0).count() < 2 * len(rows)
    assert {r.section for r in proximity.track_sections(points, 20.0).collect()} == {1}
