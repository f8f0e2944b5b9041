"""Exact pairwise spatial relations, including the degenerate cases."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from plain_relations import Shape, distance, relate


def box(x0, y0, x1, y1, hole=None):
    rings = [[[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]]
    if hole:
        hx0, hy0, hx1, hy1 = hole
        rings.append([[hx0, hy0], [hx0, hy1], [hx1, hy1], [hx1, hy0], [hx0, hy0]])
    return Shape("Polygon", [rings])


def line(*pts):
    return Shape("LineString", [[[list(p) for p in pts]]])


def point(x, y):
    return Shape("Point", [[[[x, y]]]])


def test_identical_polygons_contain_each_other():
    r = relate(box(0, 0, 2, 2), box(0, 0, 2, 2))
    assert r["a_contains_b"] and r["b_contains_a"]
    assert not r["overlaps"] and not r["touches"]


def test_polygon_filling_a_hole_only_touches():
    outer = box(0, 0, 10, 10, hole=(3, 3, 6, 6))
    r = relate(outer, box(3, 3, 6, 6))
    assert r["touches"] and not r["overlaps"] and not r["a_contains_b"]
    assert not r["b_contains_a"] and r["intersects"]


def test_neighbours_along_an_edge_and_at_a_corner_touch():
    assert relate(box(0, 0, 1, 1), box(1, 0, 2, 1))["touches"]
    assert relate(box(0, 0, 1, 1), box(1, 1, 2, 2))["touches"]
    assert not relate(box(0, 0, 1, 1), box(2, 2, 3, 3))["intersects"]


def test_overlap_and_containment_with_edge_contact():
    r = relate(box(0, 0, 2, 2), box(1, 1, 3, 3))
    assert r["overlaps"] and not r["a_contains_b"] and not r["touches"]
    r = relate(box(0, 0, 4, 4), box(0, 1, 2, 2))
    assert r["a_contains_b"] and not r["overlaps"]


def test_points_and_holes():
    poly = box(0, 0, 10, 10, hole=(3, 3, 6, 6))
    assert relate(poly, point(1, 1))["a_contains_b"]
    assert not relate(poly, point(4, 4))["intersects"]
    on_hole_edge = relate(poly, point(3, 4))
    assert on_hole_edge["touches"] and not on_hole_edge["a_contains_b"]
    assert relate(poly, point(0, 5))["touches"]


def test_lines_against_a_polygon():
    poly = box(0, 0, 4, 4)
    assert relate(line((-1, 2), (2, 2)), poly)["crosses"]
    assert not relate(line((1, 1), (2, 2)), poly)["crosses"]
    assert relate(poly, line((1, 1), (2, 2)))["a_contains_b"]
    along = relate(line((0, 1), (0, 3)), poly)
    assert not along["crosses"] and along["touches"] and not along["b_contains_a"]
    assert not relate(line((5, 5), (6, 6)), poly)["intersects"]
    inside_touching = relate(poly, line((0, 2), (2, 2)))
    assert inside_touching["a_contains_b"]


def test_slanted_edge_is_exact():
    ring = [[224, 32], [480, 32], [224, 224], [224, 32]]
    tri = Shape("Polygon", [[ring]])
    tri_deg = Shape("Polygon", [[[[-74.25 + x / 1024, 40.5 + y / 1024] for x, y in ring]]])
    on_edge = point(-74.25 + 428 / 1024, 40.5 + 71 / 1024)
    assert relate(tri_deg, on_edge)["touches"]
    assert relate(tri, point(300, 60))["a_contains_b"]


def test_distance():
    assert distance(point(0, 0), line((1, -1), (1, 1))) == 1.0
    assert distance(point(0, 0), line((-1, 0), (1, 0))) == 0.0
    assert abs(distance(point(0, 0), line((3, 4), (3, 8))) - 5.0) < 1e-12


coords = st.integers(min_value=0, max_value=12)


@settings(max_examples=300, deadline=None)
@given(coords, coords, coords, coords, coords, coords, coords, coords)
def test_boxes_match_interval_arithmetic(a, b, c, d, e, f, g, h):
    ax0, ax1 = sorted((a, b))
    ay0, ay1 = sorted((c, d))
    bx0, bx1 = sorted((e, f))
    by0, by1 = sorted((g, h))
    if ax0 == ax1 or ay0 == ay1 or bx0 == bx1 or by0 == by1:
        return
    A, B = box(ax0, ay0, ax1, ay1), box(bx0, by0, bx1, by1)
    r, s = relate(A, B), relate(B, A)
    ox = min(ax1, bx1) - max(ax0, bx0)
    oy = min(ay1, by1) - max(ay0, by0)
    meet = ox >= 0 and oy >= 0
    interiors = ox > 0 and oy > 0
    a_has_b = ax0 <= bx0 and bx1 <= ax1 and ay0 <= by0 and by1 <= ay1
    b_has_a = bx0 <= ax0 and ax1 <= bx1 and by0 <= ay0 and ay1 <= by1
    assert r["intersects"] == meet
    assert r["touches"] == (meet and not interiors)
    assert r["a_contains_b"] == a_has_b
    assert r["b_contains_a"] == b_has_a
    assert r["overlaps"] == (interiors and not a_has_b and not b_has_a)
    assert s["a_contains_b"] == r["b_contains_a"]
    assert s["touches"] == r["touches"] and s["overlaps"] == r["overlaps"]
