"""Grids of square cells over a lon/lat box.

Cells are numbered from 1, row by row, starting at the south-west corner:
``cell = row0 * ncols + col0 + 1`` with 0-based ``row0`` and ``col0``.
Cells are half open, so a coordinate on a boundary belongs to the cell east or
north of it.

Snapping is exact on decimals: each double is read as its shortest decimal
form, cut down to ``SCALE`` decimals and turned into an integer count of
``10**-SCALE`` degree units.  Boxes and steps have at most ``SCALE`` decimals,
so cutting never moves a coordinate over a boundary, and floor division of the
integers places it exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 12
UNITS_PER_DEGREE = 10**SCALE


def degree_units(c: Column | str) -> Column:
    """Whole 1e-12 degree units in a double column, rounded down.

    Out-of-range or non-finite values give null instead of failing.
    """
    col = F.col(c) if isinstance(c, str) else c
    dec = F.floor(col.try_cast("decimal(38,18)"), F.lit(SCALE))
    return (dec * F.lit(UNITS_PER_DEGREE)).try_cast("bigint")


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of integer columns, for ``b > 0`` and ``|a| < 2**53``.

    ``a - pmod(a, b)`` is a multiple of ``b``, so the double quotient is an
    exact integer.
    """
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def literal_units(value: float) -> int:
    """The same unit count for an edge or step of a grid, which must be a whole number of units."""
    units = Decimal(repr(float(value))).scaleb(SCALE)
    if units != int(units):
        raise ValueError(f"{value} has more than {SCALE} decimals")
    return int(units)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def box_holds(lon, lat, west, south, east, north) -> Column:
    """Both coordinates non-null and inside the half-open box; any argument may be a Column."""
    lon, lat = _col(lon), _col(lat)
    w, s, e, n = (x if isinstance(x, Column) else F.lit(x) for x in (west, south, east, north))
    return lon.isNotNull() & lat.isNotNull() & (lon >= w) & (lon < e) & (lat >= s) & (lat < n)


def cell_in_zone(lon, lat, west: Column, south: Column, east: Column, step: Column) -> Column:
    """Cell id from zone columns, with ``ncols = ceil((east - west) / step)`` in exact units."""
    step_u = degree_units(step)
    west_u = degree_units(west)
    ncols = floor_div(degree_units(east) - west_u + step_u - F.lit(1), step_u)
    col0 = floor_div(degree_units(lon) - west_u, step_u)
    row0 = floor_div(degree_units(lat) - degree_units(south), step_u)
    return row0 * ncols + col0 + F.lit(1)


@dataclass(frozen=True)
class Grid:
    """A box ``(west, south, east, north)`` in degrees and a cell ``step``.

    The step need not divide the box; the last column and top row are then
    narrower but still inside the box.
    """

    west: float
    south: float
    east: float
    north: float
    step: float

    @property
    def ncols(self) -> int:
        width = literal_units(self.east) - literal_units(self.west)
        step = literal_units(self.step)
        return -(-width // step)

    @property
    def nrows(self) -> int:
        height = literal_units(self.north) - literal_units(self.south)
        step = literal_units(self.step)
        return -(-height // step)

    def inside(self, lon: Column | str = "lon", lat: Column | str = "lat") -> Column:
        """True when both coordinates are non-null and inside the half-open box."""
        return box_holds(lon, lat, self.west, self.south, self.east, self.north)

    def cell(self, lon: Column | str = "lon", lat: Column | str = "lat") -> Column:
        """Cell id of a coordinate; only meaningful where ``inside`` holds."""
        step = F.lit(literal_units(self.step))
        col0 = floor_div(degree_units(lon) - F.lit(literal_units(self.west)), step)
        row0 = floor_div(degree_units(lat) - F.lit(literal_units(self.south)), step)
        return row0 * F.lit(self.ncols) + col0 + F.lit(1)

    def snap(self, lon: Column | str = "lon", lat: Column | str = "lat") -> Column:
        """Cell id, or null outside the box or without coordinates."""
        return F.when(self.inside(lon, lat), self.cell(lon, lat))

    def center_lon(self, vertex: Column | str = "vertex", wrap_last_column: bool = False) -> Column:
        """Longitude of the centre of a cell.

        ``wrap_last_column`` applies the compatibility rule ``col = id mod ncols``,
        which gives column 0 (just west of the box) to the last column.
        """
        v = F.col(vertex) if isinstance(vertex, str) else vertex
        ncols = F.lit(self.ncols).cast("bigint")
        col = F.pmod(v, ncols) if wrap_last_column else F.pmod(v - F.lit(1), ncols) + F.lit(1)
        return F.lit(self.west) + (col.cast("double") - F.lit(0.5)) * F.lit(self.step)

    def center_lat(self, vertex: Column | str = "vertex") -> Column:
        """Latitude of the centre of a cell."""
        v = F.col(vertex) if isinstance(vertex, str) else vertex
        row = F.ceil(v.cast("double") / F.lit(float(self.ncols)))
        return F.lit(self.south) + (row.cast("double") - F.lit(0.5)) * F.lit(self.step)

    def center_lon_units(self, vertex: str = "vertex") -> Column:
        """Longitude of the centre of a cell in whole degree units, for a step of an even number of units."""
        step = literal_units(self.step)
        return F.pmod(F.col(vertex) - F.lit(1), F.lit(self.ncols)) * F.lit(step) + F.lit(literal_units(self.west) + step // 2)

    def center_lat_units(self, vertex: str = "vertex") -> Column:
        """Latitude of the centre of a cell in whole degree units, for a step of an even number of units."""
        step = literal_units(self.step)
        return floor_div(F.col(vertex) - F.lit(1), F.lit(self.ncols)) * F.lit(step) + F.lit(literal_units(self.south) + step // 2)

    @staticmethod
    def from_row(row) -> "Grid":
        return Grid(row["west"], row["south"], row["east"], row["north"], row["step"])


# The city grid of the position files: Thessaloniki, cells of 1e-6 degrees.
CITY_FINE = Grid(22.82, 40.49, 23.00, 40.71, 1e-6)
# The same box with 1e-4 degree (about 10 m) cells.
CITY_10M = Grid(22.82, 40.49, 23.00, 40.71, 1e-4)
