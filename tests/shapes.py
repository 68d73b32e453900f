"""Hand-made zone documents and points for tests.

The zones are made up for the tests: small squares, a concave L, a square with
a hole, a diamond and a two-part MultiPolygon on a 0.01-degree lattice, plus
features that are unusable on purpose.
"""

import json


def ring(*pts):
    pts = [list(p) for p in pts]
    return pts + [pts[0]]


def square(x0, y0, d):
    return ring((x0, y0), (x0 + d, y0), (x0 + d, y0 + d), (x0, y0 + d))


def feature(zone, geometry, borough="B"):
    props = {"zone": zone, "borough": borough} if zone is not None else {"borough": borough}
    return {"type": "Feature", "properties": props, "geometry": geometry}


def poly(*rings):
    return {"type": "Polygon", "coordinates": list(rings)}


def multi(*polys):
    return {"type": "MultiPolygon", "coordinates": [list(p) for p in polys]}


FEATURES = [
    feature("Square", poly(square(0.0, 0.0, 0.01))),
    feature("Ell", poly(ring((0.02, 0.0), (0.03, 0.0), (0.03, 0.004), (0.024, 0.004), (0.024, 0.01), (0.02, 0.01)))),
    feature("Holed", poly(square(0.04, 0.0, 0.01), square(0.043, 0.003, 0.004))),
    feature("Diamond", poly(ring((0.065, 0.0), (0.07, 0.005), (0.065, 0.01), (0.06, 0.005)))),
    feature("Pair", multi([square(0.08, 0.0, 0.004)], [square(0.086, 0.006, 0.004)])),
    # reversed ring direction (clockwise shell)
    feature("Reversed", poly(list(reversed(square(0.1, 0.0, 0.01))))),
    # two overlapping features sharing one name, one more overlapping with another name
    feature("Twin", poly(square(0.0, 0.02, 0.01))),
    feature("Twin", poly(square(0.005, 0.02, 0.01))),
    feature("Other", poly(square(0.007, 0.022, 0.002))),
    # polygon much smaller than a resolution-9 cell
    feature("Speck", poly(square(0.05, 0.0205, 0.0001))),
    # unusable ones
    feature("NoGeom", None),
    feature("Empty", {"type": "Polygon", "coordinates": []}),
    feature("Pin", {"type": "Point", "coordinates": [0.5, 0.5]}),
    feature("Open", {"type": "Polygon", "coordinates": [[[0.3, 0.3], [0.31, 0.3], [0.31, 0.31], [0.3, 0.31]]]}),
    feature(None, poly(square(0.2, 0.2, 0.01))),
]


def documents():
    """(file_name, body) rows: a good file, an empty one, a null one and a cut one."""
    good = json.dumps({"type": "FeatureCollection", "features": FEATURES})
    return [("zones/a.geojson", good),
            ("zones/empty.geojson", '{"type": "FeatureCollection", "features": []}'),
            ("zones/null.geojson", '{"type": "FeatureCollection", "features": null}'),
            ("zones/cut.geojson", good[:200])]
