"""Exact spatial relations of one pair of geometries in plain Python, to test the spatial joins with.

The method is split and classify: every segment of one shape is cut where it meets the
other shape's boundary, and each resulting piece (through its midpoint), each vertex and each
point is located in the other shape's interior, boundary or exterior. Pieces that run along the
other shape's boundary are compared by which side each shape's interior lies on. From these
locations follow the relations of the dimensionally extended nine-intersection model.

Orientation signs are exact: a floating-point result too close to zero is recomputed with
rationals from the coordinates' decimal values, so points written on an edge are on it.
"""

from __future__ import annotations

import json
from fractions import Fraction

import numpy as np

EXTERIOR, BOUNDARY, INTERIOR = 0, 1, 2
_REL_TOL = 1e-12
_PARAM_EPS = 1e-12


class Shape:
    """A parsed geometry: points, paths or polygon rings, with its segments."""

    def __init__(self, gtype: str, parts: list):
        self.type = gtype
        if gtype in ("Point", "MultiPoint"):
            self.dim = 0
        elif gtype in ("LineString", "MultiLineString"):
            self.dim = 1
        else:
            self.dim = 2
        self.points = np.zeros((0, 2))
        self.paths: list[np.ndarray] = []
        segs, left, ends = [], [], []
        if self.dim == 0:
            self.points = _xy([p[0][0] for p in parts])
        elif self.dim == 1:
            counts: dict[tuple, int] = {}
            for part in parts:
                for path in part:
                    arr = _xy(path)
                    self.paths.append(arr)
                    if len(arr) >= 2:
                        segs.append(np.hstack([arr[:-1], arr[1:]]))
                        if not np.array_equal(arr[0], arr[-1]):
                            for v in (tuple(arr[0]), tuple(arr[-1])):
                                counts[v] = counts.get(v, 0) + 1
            ends = [v for v, c in counts.items() if c % 2 == 1]
        else:
            for part in parts:
                for k, ring in enumerate(part):
                    arr = _xy(ring)
                    if len(arr) < 2:
                        continue
                    if not np.array_equal(arr[0], arr[-1]):
                        arr = np.vstack([arr, arr[:1]])
                    s = np.hstack([arr[:-1], arr[1:]])
                    s = s[(s[:, 0] != s[:, 2]) | (s[:, 1] != s[:, 3])]
                    signed = _signed_area(arr)
                    # interior lies to the left of a shell traversed counter-clockwise and to
                    # the right of a hole traversed counter-clockwise
                    inside_left = (signed > 0) != (k > 0)
                    segs.append(s)
                    left.append(np.full(len(s), inside_left))
        self.segs = np.vstack(segs) if segs else np.zeros((0, 4))
        self.left = np.concatenate(left) if left else np.zeros(0, dtype=bool)
        self.ends = np.array(ends, dtype=float).reshape(-1, 2)
        verts = [self.points] + [p for p in self.paths] + \
            ([self.segs[:, :2]] if self.dim == 2 and len(self.segs) else [])
        self.vertices = np.vstack(verts) if verts else np.zeros((0, 2))


def _xy(positions) -> np.ndarray:
    """x and y of each position as an (n, 2) array; extra coordinates are ignored."""
    return np.array([p[:2] for p in positions], dtype=float).reshape(-1, 2)


def _signed_area(ring: np.ndarray) -> float:
    x = ring[:, 0] - ring[0, 0]
    y = ring[:, 1] - ring[0, 1]
    return 0.5 * float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]))


def _frac(v: float) -> Fraction:
    return Fraction(repr(float(v)))


def _orient(ax, ay, bx, by, px, py) -> np.ndarray:
    """Exact sign of (b - a) x (p - a), elementwise over broadcast arrays."""
    dx, dy, qx, qy = bx - ax, by - ay, px - ax, py - ay
    o = np.asarray(dx * qy - dy * qx, dtype=float)
    scale = (np.abs(dx) + np.abs(dy) + np.abs(qx) + np.abs(qy)) \
        * (1.0 + np.abs(ax) + np.abs(ay) + np.abs(px) + np.abs(py))
    sign = np.sign(o).astype(np.int8)
    unsure = ~(np.abs(o) > _REL_TOL * scale)
    if unsure.any():
        ax, ay, bx, by, px, py = np.broadcast_arrays(ax, ay, bx, by, px, py)
        sign = np.array(np.broadcast_to(sign, o.shape))
        for idx in zip(*np.nonzero(unsure)):
            a = (_frac(ax[idx]), _frac(ay[idx]))
            b = (_frac(bx[idx]), _frac(by[idx]))
            p = (_frac(px[idx]), _frac(py[idx]))
            e = (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
            sign[idx] = (e > 0) - (e < 0)
    return sign


def locate_in_area(pts: np.ndarray, area: Shape) -> np.ndarray:
    """Interior, boundary or exterior of a polygonal shape, for each point."""
    if len(pts) == 0 or len(area.segs) == 0:
        return np.zeros(len(pts), dtype=np.int8)
    px, py = pts[:, 0:1], pts[:, 1:2]
    ax, ay, bx, by = (area.segs[:, i][None, :] for i in range(4))
    spans = (py >= np.minimum(ay, by)) & (py <= np.maximum(ay, by))
    rows, cols = np.nonzero(spans)
    s = np.zeros(spans.shape, dtype=np.int8)
    if len(rows):
        s[rows, cols] = _orient(ax[0, cols], ay[0, cols], bx[0, cols], by[0, cols],
                                px[rows, 0], py[rows, 0])
    on_edge = spans & (s == 0) & (px >= np.minimum(ax, bx)) & (px <= np.maximum(ax, bx))
    cross = ((ay > py) != (by > py)) & (s != 0) & ((s > 0) == (by > ay))
    odd = (cross.sum(axis=1) % 2) == 1
    return np.where(on_edge.any(axis=1), BOUNDARY, np.where(odd, INTERIOR, EXTERIOR)).astype(
        np.int8)


def locate_on_line(pts: np.ndarray, line: Shape) -> np.ndarray:
    """Interior (on a path), boundary (an end point) or exterior, for each point."""
    out = np.zeros(len(pts), dtype=np.int8)
    if len(pts) == 0 or len(line.segs) == 0:
        return out
    px, py = pts[:, 0:1], pts[:, 1:2]
    ax, ay, bx, by = (line.segs[:, i][None, :] for i in range(4))
    inbox = (px >= np.minimum(ax, bx)) & (px <= np.maximum(ax, bx)) \
        & (py >= np.minimum(ay, by)) & (py <= np.maximum(ay, by))
    rows, cols = np.nonzero(inbox)
    hit = np.zeros(inbox.shape, dtype=bool)
    if len(rows):
        hit[rows, cols] = _orient(ax[0, cols], ay[0, cols], bx[0, cols], by[0, cols],
                                  px[rows, 0], py[rows, 0]) == 0
    on = hit.any(axis=1)
    out[on] = INTERIOR
    if len(line.ends):
        is_end = (pts[:, None, :] == line.ends[None, :, :]).all(axis=2).any(axis=1)
        out[on & is_end] = BOUNDARY
    return out


def locate(pts: np.ndarray, shape: Shape) -> np.ndarray:
    if shape.dim == 2:
        return locate_in_area(pts, shape)
    if shape.dim == 1:
        return locate_on_line(pts, shape)
    out = np.zeros(len(pts), dtype=np.int8)
    if len(pts) and len(shape.points):
        same = (pts[:, None, :] == shape.points[None, :, :]).all(axis=2).any(axis=1)
        out[same] = INTERIOR
    return out


def _pieces(x: Shape, y: Shape) -> tuple[np.ndarray, list[tuple[bool, bool]]]:
    """Cut x's segments at y's segments.

    Returns the midpoints of the pieces that do not run along y, and for each piece that does,
    ``(x_inside_left, y_inside_left)`` relative to x's direction.
    """
    xs, ys = x.segs, y.segs
    if len(xs) == 0:
        return np.zeros((0, 2)), []
    if len(ys) == 0:
        return (xs[:, :2] + xs[:, 2:]) / 2.0, []
    ax, ay, bx, by = (xs[:, i][:, None] for i in range(4))
    cx, cy, dx, dy = (ys[:, i][None, :] for i in range(4))
    # boxes must meet before any exact test is worth doing
    near = (np.maximum(np.minimum(ax, bx), np.minimum(cx, dx))
            <= np.minimum(np.maximum(ax, bx), np.maximum(cx, dx))) \
        & (np.maximum(np.minimum(ay, by), np.minimum(cy, dy))
           <= np.minimum(np.maximum(ay, by), np.maximum(cy, dy)))
    rows, cols = np.nonzero(near)
    quiet = np.ones(len(xs), dtype=bool)
    quiet[rows] = False
    mids = [(xs[quiet, :2] + xs[quiet, 2:]) / 2.0]
    shared: list[tuple[bool, bool]] = []
    if len(rows) == 0:
        return mids[0], shared
    A, Y = xs[rows], ys[cols]
    oc = _orient(A[:, 0], A[:, 1], A[:, 2], A[:, 3], Y[:, 0], Y[:, 1])
    od = _orient(A[:, 0], A[:, 1], A[:, 2], A[:, 3], Y[:, 2], Y[:, 3])
    oa = _orient(Y[:, 0], Y[:, 1], Y[:, 2], Y[:, 3], A[:, 0], A[:, 1])
    ob = _orient(Y[:, 0], Y[:, 1], Y[:, 2], Y[:, 3], A[:, 2], A[:, 3])
    r = A[:, 2:] - A[:, :2]
    rr = (r * r).sum(axis=1)
    q = Y[:, 2:] - Y[:, :2]
    collinear = (oc == 0) & (od == 0)
    tc = ((Y[:, :2] - A[:, :2]) * r).sum(axis=1) / rr
    td = ((Y[:, 2:] - A[:, :2]) * r).sum(axis=1) / rr
    lo = np.clip(np.minimum(tc, td), 0.0, 1.0)
    hi = np.clip(np.maximum(tc, td), 0.0, 1.0)
    same_dir = (q * r).sum(axis=1) > 0
    y_left = y.left[cols] if len(y.left) else np.zeros(len(cols), dtype=bool)
    crossing = ~collinear & (oc.astype(int) * od <= 0) & (oa.astype(int) * ob <= 0)
    den = r[:, 0] * q[:, 1] - r[:, 1] * q[:, 0]
    w = Y[:, :2] - A[:, :2]
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.clip((w[:, 0] * q[:, 1] - w[:, 1] * q[:, 0]) / den, 0.0, 1.0)
    crossing &= den != 0
    run = collinear & (hi - lo > _PARAM_EPS)
    touch = collinear & ~run & (hi >= lo)
    starts = np.searchsorted(rows, np.unique(rows))
    bounds = list(starts) + [len(rows)]
    for k in range(len(starts)):
        sl = slice(bounds[k], bounds[k + 1])
        i = rows[bounds[k]]
        cuts = [np.array([0.0, 1.0]), t[sl][crossing[sl]], lo[sl][touch[sl]],
                lo[sl][run[sl]], hi[sl][run[sl]]]
        ts = np.unique(np.concatenate(cuts))
        ts = ts[np.concatenate([[True], np.diff(ts) > _PARAM_EPS])]
        tm = (ts[:-1] + ts[1:]) / 2.0
        rlo, rhi = lo[sl][run[sl]], hi[sl][run[sl]]
        rside = y_left[sl][run[sl]] == same_dir[sl][run[sl]]
        if len(rlo):
            inside = (tm[:, None] >= rlo[None, :] - _PARAM_EPS) \
                & (tm[:, None] <= rhi[None, :] + _PARAM_EPS)
            along = inside.any(axis=1)
            x_left = bool(x.left[i]) if len(x.left) else False
            for j in np.nonzero(along)[0]:
                shared.append((x_left, bool(rside[np.argmax(inside[j])])))
            tm = tm[~along]
        a, rv = xs[i, :2], xs[i, 2:] - xs[i, :2]
        if len(tm):
            mids.append(a[None, :] + tm[:, None] * rv[None, :])
    return np.vstack(mids), shared


class Facts:
    """Where one shape's interior and boundary lie relative to another shape."""

    def __init__(self, interior: set, boundary: set, same_side: bool, opposite_side: bool):
        self.interior = interior
        self.boundary = boundary
        self.same_side = same_side
        self.opposite_side = opposite_side

    @property
    def locations(self) -> set:
        return self.interior | self.boundary


def facts(x: Shape, y: Shape) -> Facts:
    """Locations of x's interior and boundary relative to y."""
    if x.dim == 0:
        return Facts(set(locate(x.points, y).tolist()), set(), False, False)
    mids, shared = _pieces(x, y)
    piece_loc = set(locate(mids, y).tolist())
    same = any(xl == yl for xl, yl in shared)
    opposite = any(xl != yl for xl, yl in shared)
    if shared:
        piece_loc.add(BOUNDARY)
    verts = x.vertices
    if x.dim == 1:
        if len(x.ends):
            is_end = (verts[:, None, :] == x.ends[None, :, :]).all(axis=2).any(axis=1)
        else:
            is_end = np.zeros(len(verts), dtype=bool)
        inner = set(locate(verts[~is_end], y).tolist()) | piece_loc
        ends = set(locate(x.ends, y).tolist())
        return Facts(inner, ends, same, opposite)
    return Facts(set(), piece_loc | set(locate(verts, y).tolist()), same, opposite)


def relate(a: Shape, b: Shape) -> dict[str, bool]:
    """Relations of a to b; at least one of them must be polygonal."""
    if a.dim < 2 and b.dim == 2:
        fa = facts(a, b)
        locs = fa.locations
        inter = bool(locs - {EXTERIOR}) or bool(locate(b.vertices, a).any())
        b_contains_a = EXTERIOR not in locs and INTERIOR in fa.interior
        crosses = a.dim == 1 and INTERIOR in fa.interior and EXTERIOR in fa.interior
        return {"a_contains_b": False, "b_contains_a": b_contains_a, "overlaps": False,
                "touches": inter and INTERIOR not in fa.interior,
                "crosses": crosses, "intersects": inter}
    if a.dim == 2 and b.dim < 2:
        r = relate(b, a)
        return {"a_contains_b": r["b_contains_a"], "b_contains_a": False, "overlaps": False,
                "touches": r["touches"], "crosses": r["crosses"], "intersects": r["intersects"]}
    if a.dim == 2 and b.dim == 2:
        fa, fb = facts(a, b), facts(b, a)
        interiors_meet = INTERIOR in fa.boundary or INTERIOR in fb.boundary or fa.same_side
        a_outside = EXTERIOR in fa.boundary or INTERIOR in fb.boundary or fa.opposite_side
        b_outside = EXTERIOR in fb.boundary or INTERIOR in fa.boundary or fb.opposite_side
        inter = interiors_meet or bool(fa.boundary - {EXTERIOR}) or bool(fb.boundary - {EXTERIOR})
        return {"a_contains_b": interiors_meet and not b_outside,
                "b_contains_a": interiors_meet and not a_outside,
                "overlaps": interiors_meet and a_outside and b_outside,
                "touches": inter and not interiors_meet, "crosses": False,
                "intersects": inter}
    raise ValueError("relate needs at least one polygonal shape")


def distance(a: Shape, b: Shape) -> float:
    """Least planar distance between a point set and a point or line shape; 0 when they meet."""
    pts = a.vertices if a.dim == 0 else a.vertices
    if b.dim == 0:
        diff = pts[:, None, :] - b.points[None, :, :]
        return float(np.sqrt((diff ** 2).sum(axis=2)).min())
    if a.dim == 0 and b.dim >= 1:
        if (locate(pts, b) != EXTERIOR).any():
            return 0.0
        segs = b.segs
        p = pts[:, None, :]
        s0, s1 = segs[None, :, :2], segs[None, :, 2:]
        r = s1 - s0
        rr = (r ** 2).sum(axis=2)
        t = np.where(rr > 0, ((p - s0) * r).sum(axis=2) / np.where(rr > 0, rr, 1.0), 0.0)
        t = np.clip(t, 0.0, 1.0)
        closest = s0 + t[:, :, None] * r
        return float(np.sqrt(((p - closest) ** 2).sum(axis=2)).min())
    raise ValueError("distance is defined here for points against points or lines")


def shape_from_geojson(text: str) -> Shape:
    """Shape from GeoJSON geometry text (``type`` and ``coordinates``)."""
    g = json.loads(text)
    t, c = g["type"], g["coordinates"]
    parts = {
        "Point": lambda: [[[c]]],
        "MultiPoint": lambda: [[[p]] for p in c],
        "LineString": lambda: [[c]],
        "MultiLineString": lambda: [[p] for p in c],
        "Polygon": lambda: [c],
        "MultiPolygon": lambda: c,
    }[t]()
    return Shape(t, parts)
