"""Well-Known Binary for zone-side geometry columns.

Spark has no expression that turns a double into its IEEE-754 bytes, so WKB is
written and read by Arrow-batched pandas UDFs.  They run only on the zone side
(hundreds of rows), never on trips.  A geometry is handed over flattened into
plain arrays, which Arrow moves as contiguous buffers::

    xs, ys        every position, in order
    ring_sizes    positions per ring
    part_rings    rings per part (polygon)

Byte order written: little-endian (NDR).  Both byte orders are read.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geozone.functions.geometry import _col

WKB_POINT, WKB_LINESTRING, WKB_POLYGON, WKB_MULTIPOLYGON = 1, 2, 3, 6
_TYPE_CODES = {"Point": WKB_POINT, "LineString": WKB_LINESTRING, "Polygon": WKB_POLYGON, "MultiPolygon": WKB_MULTIPOLYGON}
_CODE_TYPES = {v: k for k, v in _TYPE_CODES.items()}


def flatten(g) -> Column:
    """``struct<type, xs, ys, ring_sizes, part_rings>`` of a geometry struct."""
    g = _col(g)
    rings = F.flatten(g["parts"])
    verts = F.flatten(rings)
    return F.struct(g["type"].alias("type"),
                    F.transform(verts, lambda v: v["x"]).alias("xs"),
                    F.transform(verts, lambda v: v["y"]).alias("ys"),
                    F.transform(rings, lambda r: F.size(r)).alias("ring_sizes"),
                    F.transform(g["parts"], lambda p: F.size(p)).alias("part_rings"))


def _ring_bytes(xs: np.ndarray, ys: np.ndarray) -> bytes:
    xy = np.empty(2 * len(xs), dtype="<f8")
    xy[0::2], xy[1::2] = xs, ys
    return struct.pack("<I", len(xs)) + xy.tobytes()


def encode(gtype: str, xs, ys, ring_sizes, part_rings) -> bytes | None:
    """WKB of one flattened geometry."""
    code = _TYPE_CODES.get(gtype)
    if code is None:
        return None
    xs, ys = np.asarray(xs, dtype="f8"), np.asarray(ys, dtype="f8")
    if code == WKB_POINT:
        return struct.pack("<BIdd", 1, WKB_POINT, xs[0], ys[0])
    if code == WKB_LINESTRING:
        return struct.pack("<BI", 1, WKB_LINESTRING) + _ring_bytes(xs, ys)
    starts = np.concatenate([[0], np.cumsum(ring_sizes)]).astype(int)
    rings = [_ring_bytes(xs[starts[i]:starts[i + 1]], ys[starts[i]:starts[i + 1]]) for i in range(len(ring_sizes))]
    polys, k = [], 0
    for n in part_rings:
        polys.append(struct.pack("<BII", 1, WKB_POLYGON, int(n)) + b"".join(rings[k:k + int(n)]))
        k += int(n)
    if code == WKB_POLYGON:
        return polys[0] if polys else struct.pack("<BII", 1, WKB_POLYGON, 0)
    return struct.pack("<BII", 1, WKB_MULTIPOLYGON, len(polys)) + b"".join(polys)


def decode(buf: bytes) -> tuple[str, list, list, list, list]:
    """Read WKB into ``(type, xs, ys, ring_sizes, part_rings)``."""
    pos = 0

    def header():
        nonlocal pos
        order = "<" if buf[pos] == 1 else ">"
        (code,) = struct.unpack_from(order + "I", buf, pos + 1)
        pos += 5
        return order, code

    def count(order):
        nonlocal pos
        (n,) = struct.unpack_from(order + "I", buf, pos)
        pos += 4
        return n

    def coords(order, n):
        nonlocal pos
        a = np.frombuffer(buf, dtype=order + "f8", count=2 * n, offset=pos)
        pos += 16 * n
        return a[0::2].tolist(), a[1::2].tolist()

    xs, ys, ring_sizes, part_rings = [], [], [], []

    def polygon(order):
        n = count(order)
        for _ in range(n):
            m = count(order)
            x, y = coords(order, m)
            xs.extend(x), ys.extend(y), ring_sizes.append(m)
        part_rings.append(n)

    order, code = header()
    if code == WKB_POINT:
        x, y = coords(order, 1)
        xs.extend(x), ys.extend(y), ring_sizes.append(1), part_rings.append(1)
    elif code == WKB_LINESTRING:
        m = count(order)
        x, y = coords(order, m)
        xs.extend(x), ys.extend(y), ring_sizes.append(m), part_rings.append(1)
    elif code == WKB_POLYGON:
        polygon(order)
    elif code == WKB_MULTIPOLYGON:
        for _ in range(count(order)):
            o2, _c = header()
            polygon(o2)
    else:
        raise ValueError(f"unsupported WKB type {code}")
    return _CODE_TYPES[code], xs, ys, ring_sizes, part_rings


@F.pandas_udf(T.BinaryType())
def _encode_udf(flat: pd.DataFrame) -> pd.Series:
    out = []
    for t, xs, ys, rs, pr in zip(flat["type"], flat["xs"], flat["ys"], flat["ring_sizes"], flat["part_rings"]):
        out.append(None if t is None or xs is None else encode(t, xs, ys, rs, pr))
    return pd.Series(out, dtype=object)


_DECODED = T.StructType([T.StructField("type", T.StringType()),
                         T.StructField("xs", T.ArrayType(T.DoubleType())),
                         T.StructField("ys", T.ArrayType(T.DoubleType())),
                         T.StructField("ring_sizes", T.ArrayType(T.IntegerType())),
                         T.StructField("part_rings", T.ArrayType(T.IntegerType()))])


@F.pandas_udf(_DECODED)
def _decode_udf(b: pd.Series) -> pd.DataFrame:
    rows = [decode(bytes(v)) if v is not None else (None, None, None, None, None) for v in b]
    return pd.DataFrame(rows, columns=["type", "xs", "ys", "ring_sizes", "part_rings"])


def to_wkb(g) -> Column:
    """WKB (little-endian) of a geometry struct; null for a null geometry."""
    g = _col(g)
    return F.when(g.isNotNull(), _encode_udf(flatten(g)))


def from_wkb(b) -> Column:
    """Decode WKB into the flattened form of :func:`flatten`."""
    return _decode_udf(_col(b))
