"""Python reference implementations for validating Spark results that cannot be expressed in SQL."""

import re
from collections.abc import Iterable, Sequence
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import accumulate, pairwise

import numpy as np

Point = tuple[float, float]


def encode(points: Sequence[Point]) -> str:
    scaled_points = [
        (0, 0),
        *((round(lat * 1e5), round(lon * 1e5)) for lat, lon in points),
    ]
    polyline = ""
    for previous, current in pairwise(scaled_points):
        for delta in current[0] - previous[0], current[1] - previous[1]:
            value = 2 * delta if delta >= 0 else -2 * delta - 1
            while value >= 32:
                value, chunk = divmod(value, 32)
                polyline += chr(95 + chunk)
            polyline += chr(63 + value)
    return polyline


def decode(polyline: str) -> list[Point] | None:
    deltas, chunks = [], []
    for character in polyline:
        if not "?" <= character <= "~" or len(chunks) == 6:
            return None
        chunks.append((ord(character) - 63) % 32)
        if character < "_":
            value = sum(chunk * 32**index for index, chunk in enumerate(chunks))
            deltas.append(-(value + 1) // 2 if value % 2 else value // 2)
            chunks = []
    if chunks or not deltas or len(deltas) % 2:
        return None
    scaled_points = zip(accumulate(deltas[0::2]), accumulate(deltas[1::2]), strict=True)
    points = [(lat_e5 / 1e5, lon_e5 / 1e5) for lat_e5, lon_e5 in scaled_points]
    return (
        points
        if all(abs(lat) <= 90 and abs(lon) <= 180 for lat, lon in points)
        else None
    )


def miles(points: Sequence[Point]) -> float:
    """Return the path length in miles by numerical integration on the WGS 84 ellipsoid. Assumes short segments."""
    semi_major_axis = 6378137.0
    eccentricity_squared = 0.00669437999014
    metres = 0.0
    for start, end in pairwise(points):
        lat, lon = np.radians(np.linspace(start, end, 65)).T
        mid_lat = (lat[1:] + lat[:-1]) / 2
        curvature_term = 1 - eccentricity_squared * np.sin(mid_lat) ** 2
        delta_north = (
            semi_major_axis
            * (1 - eccentricity_squared)
            / curvature_term**1.5
            * np.diff(lat)
        )
        delta_east = (
            semi_major_axis / curvature_term**0.5 * np.cos(mid_lat) * np.diff(lon)
        )
        metres += np.hypot(delta_north, delta_east).sum()
    return float(metres / 1609.344)


def select_canonical_shapes(shapes: Iterable[tuple]) -> list[tuple[int, str, str]]:
    """Return one (link ID, normalized borough, repaired polyline) tuple per link, sorted by link ID."""
    variants: dict[int, list] = {}
    for link_id, borough, polyline in shapes:
        if (
            borough
            and polyline
            and re.fullmatch(r" *[+-]?[0-9]+ *", link_id or "")
            and -(2**63) <= int(link_id) < 2**63
        ):
            variants.setdefault(int(link_id), []).append(
                (polyline.count("\\"), polyline, borough)
            )
    canonical_shapes = []
    for link_id in sorted(variants):
        _, polyline, borough = min(variants[link_id])
        polyline = re.sub(r"\\{2}", r"\\", polyline)
        canonical_shapes.append(
            (
                link_id,
                borough.title(),
                polyline[:-1] if link_id in (184, 212) else polyline,
            )
        )
    return canonical_shapes


def build_expected_links(
    shapes: Iterable[tuple], stored_links: Sequence[tuple] = ()
) -> list[tuple]:
    """Build the expected link rows from raw shapes, skipping polylines used by another link in `stored_links`."""
    rows, seen_polylines = [], set()
    for link_id, borough, polyline in select_canonical_shapes(shapes):
        points = decode(polyline)
        is_duplicate = polyline in seen_polylines or any(
            row[0] != link_id and row[4] == polyline for row in stored_links
        )
        if points and len(polyline) <= 255 and len(borough) <= 13 and not is_duplicate:
            seen_polylines.add(polyline)
            rows.append((link_id, borough, points, miles(points), polyline))
    return rows


def trim_outliers_iteratively(speeds: Sequence[float]) -> tuple[int, list[float]]:
    """Trim IQR outliers until none remain. Return the number of passes that removed any, and the remaining speeds."""
    n_passes, remaining = 0, list(speeds)
    while remaining:
        q1, q3 = np.percentile(remaining, [25, 75]).tolist()
        fences = Decimal(str(q1 - 1.5 * (q3 - q1))), Decimal(str(q3 + 1.5 * (q3 - q1)))
        lower, upper = (
            float(Context(400, ROUND_HALF_UP).quantize(fence, Decimal("0.000001")))
            for fence in fences
        )
        inliers = [speed for speed in remaining if lower < speed < upper]
        if len(inliers) == len(remaining):
            break
        n_passes, remaining = n_passes + 1, inliers
    return n_passes, remaining
