"""Convert between WGS84 degrees and UTM or Web Mercator metres, for arrays of coordinates and EPSG codes.

UTM uses the Krueger series (Karney, "Transverse Mercator with an accuracy of a few nanometers", 2011).
"""

from __future__ import annotations

import numpy as np

WEB_MERCATOR = 3857
UTM_NORTH = 32600
UTM_SOUTH = 32700
EQUATOR_RADIUS_M = 6_378_137.0
FLATTENING = 1 / 298.257223563
UTM_SCALE = 0.9996
FALSE_EASTING_M = 500_000.0
FALSE_NORTHING_M = 10_000_000.0

_THIRD_FLATTENING = FLATTENING / (2 - FLATTENING)
_ECCENTRICITY = (FLATTENING * (2 - FLATTENING)) ** 0.5
_SCALED_RECTIFYING_RADIUS = (
    UTM_SCALE
    * EQUATOR_RADIUS_M
    / (1 + _THIRD_FLATTENING)
    * (1 + _THIRD_FLATTENING**2 / 4 + _THIRD_FLATTENING**4 / 64)
)


def _series_coefficients(*rows: tuple[float, ...]) -> list[float]:
    """Evaluate each coefficient at the third flattening n. Row j lists the factors of n**j, n**(j + 1), ..."""
    return [
        sum(factor * _THIRD_FLATTENING**power for power, factor in enumerate(row, j))
        for j, row in enumerate(rows, 1)
    ]


# Published fifth-order coefficients for mapping between the conformal sphere and the plane.
_FORWARD_COEFFICIENTS = _series_coefficients(
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288),
    (13 / 48, -3 / 5, 557 / 1440, 281 / 630),
    (61 / 240, -103 / 140, 15061 / 26880),
    (49561 / 161280, -179 / 168),
    (34729 / 80640,),
)
_INVERSE_COEFFICIENTS = _series_coefficients(
    (1 / 2, -2 / 3, 37 / 96, -1 / 360, -81 / 512),
    (1 / 48, 1 / 15, -437 / 1440, 46 / 105),
    (17 / 480, -37 / 840, -209 / 4480),
    (4397 / 161280, -11 / 504),
    (4583 / 161280,),
)


def _sine_series(coefficients: list[float], angle: np.ndarray) -> np.ndarray:
    """Evaluate the sum of ``c[j] * sin(2 * j * angle)`` using Clenshaw's recurrence."""
    phasor = np.exp(2j * angle)
    twice_cosine = phasor + 1 / phasor
    current = 0.0
    previous = 0.0
    for coefficient in reversed(coefficients):
        current, previous = coefficient + twice_cosine * current - previous, current
    return current * (phasor - twice_cosine / 2) * -1j


def _central_meridian(srid):
    return srid % 100 * 6 - 183


def _false_origin(srid):
    return FALSE_EASTING_M + 1j * FALSE_NORTHING_M * (srid > UTM_SOUTH)


def to_metres(degrees: np.ndarray, srid) -> np.ndarray:
    """Project WGS84 coordinates to metres. The result is not finite 90 degrees from a zone's central meridian."""
    latitude = np.radians(degrees.imag)
    longitude = np.radians(degrees.real - _central_meridian(srid))
    mercator_y = np.arcsinh(np.tan(latitude))
    tan_conformal = np.sinh(
        mercator_y - _ECCENTRICITY * np.arctanh(_ECCENTRICITY * np.sin(latitude))
    )
    cos_lon = np.cos(longitude)
    with np.errstate(all="ignore"):
        zeta = np.arctan2(tan_conformal, cos_lon) + 1j * np.arcsinh(
            np.sin(longitude) / np.hypot(tan_conformal, cos_lon)
        )
        zeta += _sine_series(_FORWARD_COEFFICIENTS, zeta)
        utm_metres = _false_origin(srid) + _SCALED_RECTIFYING_RADIUS * 1j * zeta.conj()
    return np.where(
        srid == WEB_MERCATOR,
        EQUATOR_RADIUS_M * (np.radians(degrees.real) + 1j * mercator_y),
        utm_metres,
    )


def to_degrees(metres: np.ndarray, srid) -> np.ndarray:
    """Convert projected coordinates to WGS84 degrees. Longitudes are not wrapped at the antimeridian."""
    is_mercator = srid == WEB_MERCATOR
    zeta = (
        1j
        * np.where(is_mercator, 0, metres - _false_origin(srid)).conj()
        / _SCALED_RECTIFYING_RADIUS
    )
    # Skip the series far from the central meridian, where it is invalid and would overflow.
    zeta -= _sine_series(_INVERSE_COEFFICIENTS, np.where(abs(zeta.imag) < 2, zeta, 0))
    sinh_eta = np.sinh(zeta.imag)
    cos_xi = np.cos(zeta.real)
    isometric_latitude = mercator_y = np.arcsinh(
        np.sin(zeta.real) / np.hypot(sinh_eta, cos_xi)
    )
    for _ in range(8):
        mercator_y = isometric_latitude + _ECCENTRICITY * np.arctanh(
            _ECCENTRICITY * np.tanh(mercator_y)
        )
    longitude = np.where(
        is_mercator,
        np.degrees(metres.real / EQUATOR_RADIUS_M),
        _central_meridian(srid) + np.degrees(np.arctan2(sinh_eta, cos_xi)),
    )
    mercator_y = np.where(is_mercator, metres.imag / EQUATOR_RADIUS_M, mercator_y)
    return longitude + 1j * np.degrees(np.arctan(np.sinh(mercator_y)))
