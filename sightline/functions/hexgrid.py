"""Column functions for H3 cells.

Validation and ancestor lookup use bit arithmetic in the JVM. Point-to-cell and cell-to-point
conversions are vectorised Arrow UDFs. They model each icosahedron face as the complex plane, in
which the cells of a resolution form the lattice ``a + b*OMEGA`` and the next finer resolution is
that lattice divided by a number of norm 7; an H3 digit is the remainder of that division.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from sightline.functions.sphere import is_valid_position

# Orientation of the H3 icosahedron, in radians: the centre of the first face, and the azimuth from
# that centre to the face's first corner.
_FACE_LATITUDE = 0.803582649718989942
_FACE_LONGITUDE = 1.248397419617396099
_CORNER_AZIMUTH = 5.619958268523939882

# The H3 digit of each direction, counterclockwise in steps of 60 degrees; 0 is the centre.
_DIGITS = np.array([4, 6, 2, 3, 1, 5])
# The directions of a pentagon's five children, counterclockwise from its home face.
_PENTAGON_DIRECTIONS = np.array([3, 5, 0, 1, 2])

_OMEGA = np.exp(2j * np.pi / 3)
_UNITS = np.exp(1j * np.pi / 3 * np.arange(6))
_CORNERS = 2 * _UNITS[::2]
_APERTURES = np.array(
    [1] + [2 - _OMEGA if level % 2 else 3 + _OMEGA for level in range(1, 16)]
)
_SCALES = np.cumprod(_APERTURES)
_DIRECTIONS = np.array([0, *np.argsort(_DIGITS), 0])
_STEPS = np.array([0, *_UNITS[_DIRECTIONS[1:7]], 0])


def _to_unit_vectors(latitude, longitude):
    cos_lat = np.cos(latitude)
    return np.stack(
        [cos_lat * np.cos(longitude), cos_lat * np.sin(longitude), np.sin(latitude)], -1
    )


def _turn(axis, start, end):
    """Return the counterclockwise angle from ``start`` to ``end`` about ``axis``, in revolutions."""
    start, end = np.cross(axis, [start, end])
    return np.arctan2(np.cross(start, end) @ axis, start @ end) / (2 * np.pi)


def _direction_index(face_coords):
    return np.rint(np.angle(face_coords) * 3 / np.pi).astype(np.int64) % 6


def _build_face_corners():
    """Return the corner vectors of the 20 faces, five per row: north cap, two belts, south cap."""
    centre = _to_unit_vectors(_FACE_LATITUDE, _FACE_LONGITUDE)
    north = _to_unit_vectors(_FACE_LATITUDE + np.pi / 2, _FACE_LONGITUDE)
    azimuths = _CORNER_AZIMUTH - np.array([[0], [2 * np.pi / 3]])
    headings = np.cos(azimuths) * north + np.sin(azimuths) * np.cross(north, centre)
    corner_angle = np.arctan(3 - np.sqrt(5))
    apex, first_corner = np.cos(corner_angle) * centre + np.sin(corner_angle) * headings
    axial = (first_corner @ apex) * apex
    angles = np.pi / 5 * np.arange(10)[:, None]
    radial = np.cos(angles) * (first_corner - axial) + np.sin(angles) * np.cross(
        apex, first_corner
    )
    upper = radial[::2] + axial
    lower = radial[1::2] - axial
    return np.array(
        [(apex, upper[n], upper[(n + 1) % 5]) for n in range(5)]
        + [(lower[n], upper[(n + 1) % 5], upper[n]) for n in range(5)]
        + [(upper[(n + 1) % 5], lower[n], lower[(n + 1) % 5]) for n in range(5)]
        + [(-apex, lower[(n + 1) % 5], lower[n]) for n in range(5)]
    )


_FACES = _build_face_corners()
# Candidate base cell centres ("sites") in face coordinates: at the face centre, inside the face or
# on an edge, just beyond an edge, and at the corners.
_BASE_CELL_POSITIONS = np.array([0, *_UNITS, *(2 + _OMEGA) * _UNITS, *_CORNERS])


def _project_to_sphere(face, face_coords):
    """Convert face coordinates to unit vectors. Points beyond an edge map to the adjacent face."""
    weights = 1 / 3 + (face_coords[..., None] * _CORNERS.conj()).real / 6
    corners = _FACES[face]
    edges = corners.sum(axis=-2, keepdims=True) - corners
    edge_correction = (3 - np.sqrt(5)) / 2 * np.minimum(weights, 0)
    points = (weights[..., None] * corners + edge_correction[..., None] * edges).sum(
        axis=-2
    )
    return points / np.linalg.norm(points, axis=-1, keepdims=True)


class _Grid(NamedTuple):
    """Lookup tables for the 122 base cells and their digit rotations between faces."""

    base_cell: np.ndarray  # face, site -> base cell
    turns: (
        np.ndarray
    )  # face, site, leading digit direction -> 60-degree rotations to the home face
    placement: (
        np.ndarray
    )  # base cell, leading digit direction -> face, site, inverse rotations
    pentagons: list[int]


def _build_grid() -> _Grid:
    faces = np.arange(20)[:, None]
    centres = _project_to_sphere(faces, _BASE_CELL_POSITIONS)
    offset_points = _project_to_sphere(faces, _BASE_CELL_POSITIONS + 0.01)
    # Base cells are numbered from north to south.
    base_cell = np.unique(-centres[..., 2].round(9), return_inverse=True)[1].reshape(
        20, -1
    )
    pentagons = np.unique(base_cell[:, 13:]).tolist()
    # A base cell's digits are oriented to its home face. Each row of five faces is home to its
    # interior sites and the shared sites listed here; the first and last face also own the poles.
    is_home = np.zeros_like(base_cell, bool)
    for row, shared_sites in enumerate([(2, 4), (6, 13), (2, 13), (4, 6)]):
        is_home[5 * row : 5 * row + 5, [0, 1, 3, 5, *shared_sites]] = True
    is_home[[0, 19], 13] = True

    rotations = np.zeros((*base_cell.shape, 6), np.int64)
    placement = np.zeros((122, 6, 3), np.int64)
    for (face, site), cell in np.ndenumerate(base_cell):
        home_face, home_site = np.argwhere(is_home & (base_cell == cell))[0]
        if cell not in pentagons:
            revolutions = _turn(
                centres[face, site],
                offset_points[home_face, home_site],
                offset_points[face, site],
            )
            rotations[face, site] = round(6 * revolutions)
            placement[cell] = home_face, home_site, 0
            continue
        sector = round(
            5 * _turn(centres[face, site], centres[home_face, 0], centres[face, 0])
        )
        inward = _direction_index(-_BASE_CELL_POSITIONS[site])
        for side in (-1, 0, 1):
            face_direction = (inward + side) % 6
            rotations[face, site, face_direction] = (
                _PENTAGON_DIRECTIONS[(sector + side) % 5] - face_direction
            )
        home_direction = _PENTAGON_DIRECTIONS[sector % 5]
        placement[cell, home_direction] = face, site, (inward - home_direction) % 6
    return _Grid(base_cell, rotations, placement, pentagons)


_GRID = _build_grid()


def _nearest_cell(face_coords):
    """Snap to the hex lattice, treated as two rectangular lattices offset by half a cell."""
    height = np.sqrt(3)

    def snap(point):
        return np.rint(point.real) + 1j * height * np.rint(point.imag / height)

    even = snap(face_coords)
    odd = snap(face_coords - _OMEGA) + _OMEGA
    return np.where(np.abs(face_coords - even) <= np.abs(face_coords - odd), even, odd)


def _encode(latitude, longitude, resolution: int):
    points = _to_unit_vectors(np.radians(latitude), np.radians(longitude))
    face = np.einsum("nx,fx->nf", points, _FACES.sum(axis=1)).argmax(axis=1)
    weights = np.einsum("nx,nxc->nc", points, np.linalg.inv(_FACES)[face])
    face_coords = (weights * _CORNERS).sum(axis=1) / weights.sum(axis=1)
    cell = _nearest_cell(face_coords * _SCALES[resolution])
    steps = {}
    leading_direction = np.zeros(len(face), np.int64)
    for level in range(resolution, 0, -1):
        parent = _nearest_cell(cell / _APERTURES[level])
        step = cell - parent * _APERTURES[level]
        steps[level] = off_centre, direction = np.abs(step) > 0.5, _direction_index(
            step
        )
        leading_direction = np.where(off_centre, direction, leading_direction)
        cell = parent
    site = np.abs(cell[:, None] - _BASE_CELL_POSITIONS).argmin(axis=1)
    rotations = _GRID.turns[face, site, leading_direction]
    index = 1 << 59 | resolution << 52 | _GRID.base_cell[face, site] << 45
    for level, (off_centre, direction) in steps.items():
        index |= (
            np.where(off_centre, _DIGITS[(direction + rotations) % 6], 0)
            << 45 - 3 * level
        )
    return index | _unused_digits_mask(resolution)


def _decode(index):
    offset = np.zeros(len(index), complex)
    leading_direction = np.zeros(len(index), np.int64)
    for level in range(15, 0, -1):
        digit = index >> 45 - 3 * level & 7
        offset += _STEPS[digit] / _SCALES[level]
        leading_direction = np.where(
            digit % 7 > 0, _DIRECTIONS[digit], leading_direction
        )
    face, site, rotations = _GRID.placement[index >> 45 & 127, leading_direction].T
    x, y, z = _project_to_sphere(
        face, _BASE_CELL_POSITIONS[site] + offset * _UNITS[rotations]
    ).T
    return np.degrees(np.arctan2(z, np.hypot(x, y))), np.degrees(np.arctan2(y, x))


def _unused_digits_mask(resolution: int) -> int:
    return (1 << 45 - 3 * resolution) - 1


def _to_hex(index: Column) -> Column:
    return F.lower(F.hex(index))


def point_to_cell(
    latitude: Column | str, longitude: Column | str, resolution: int
) -> Column:
    """Return the H3 cell containing a point as lowercase hex, or null for invalid coordinates."""
    if not 0 <= resolution <= 15:
        raise ValueError(f"H3 resolutions run from 0 to 15, not {resolution}")

    @F.arrow_udf(LongType())
    def cell_index(latitudes: pa.Array, longitudes: pa.Array) -> pa.Array:
        coords = (
            values.to_numpy(zero_copy_only=False) for values in (latitudes, longitudes)
        )
        finite_coords = (np.nan_to_num(values, posinf=0, neginf=0) for values in coords)
        return pa.array(_encode(*finite_coords, resolution))

    return F.when(
        is_valid_position(latitude, longitude), _to_hex(cell_index(latitude, longitude))
    )


def _is_valid_cell(index: Column) -> Column:
    digit_bits = cell_resolution(index) * 3
    base_cell = F.shiftright(index, 45).bitwiseAND(127)
    digits = F.lpad(
        F.conv(index.bitwiseAND(_unused_digits_mask(0)).cast("string"), 10, 8), 15, "0"
    )
    return (
        (F.shiftright(index, 56) == 8)
        & (base_cell < 122)
        & digits.rlike("^[0-6]*7*$")
        & (F.length(F.rtrim(digits, F.lit("7"))) * 3 == digit_bits)
        & ~(base_cell.isin(_GRID.pentagons) & digits.rlike("^0*1"))
    )


def parse_cell(cell: Column) -> Column:
    """Parse a hex string into a 64-bit H3 index, or null if it is not a valid cell."""
    index = F.conv(F.when(cell.rlike(r"\A0*[0-9a-fA-F]{15}\z"), cell), 16, 10).cast(
        "bigint"
    )
    return F.get(F.filter(F.array(index), lambda value: _is_valid_cell(value)), 0)


def cell_resolution(index: Column) -> Column:
    """Return the resolution of a 64-bit H3 index."""
    return F.shiftright(index, 52).bitwiseAND(15)


def cell_ancestor(index: Column, resolution: int) -> Column:
    """Return the ancestor of a 64-bit H3 index at a coarser resolution, as lowercase hex."""
    return _to_hex(
        index.bitwiseAND(~(15 << 52)).bitwiseOR(
            resolution << 52 | _unused_digits_mask(resolution)
        )
    )


def cell_center(cell: Column) -> Column:
    """The struct ``(latitude, longitude)`` of the cell's centre; null for an invalid cell."""
    position_schema = (
        StructType().add("latitude", DoubleType()).add("longitude", DoubleType())
    )

    @F.arrow_udf(position_schema)
    def center(indexes: pa.Array) -> pa.Array:
        coords = _decode(indexes.fill_null(0).to_numpy())
        return pa.StructArray.from_arrays(
            coords, position_schema.names, mask=indexes.is_null()
        )

    return center(parse_cell(cell))
