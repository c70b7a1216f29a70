"""Great-circle distance as the travel rule measures it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallow.functions.common import as_col

# Length of one degree of arc: 60 nautical miles of 1.1515 statute miles of 1.609344 km,
# i.e. 111.18957696 km per degree.
NAUTICAL_MILES_PER_DEGREE = 60
STATUTE_MILES_PER_NAUTICAL_MILE = 1.1515
KM_PER_STATUTE_MILE = 1.609344


def distance_km(lat1: Column | str, lon1: Column | str,
                lat2: Column | str, lon2: Column | str) -> Column:
    """Distance in km by the spherical law of cosines.

    The cosine is clamped to [-1, 1] so rounding never yields NaN, and identical points
    give exactly 0.  Null when any coordinate is null.
    """
    la1, lo1, la2, lo2 = (as_col(c) for c in (lat1, lon1, lat2, lon2))
    p1, p2 = F.radians(la1), F.radians(la2)
    cosine = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(F.radians(lo1) - F.radians(lo2))
    clamped = F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0))
    km = (F.degrees(F.acos(clamped)) * F.lit(NAUTICAL_MILES_PER_DEGREE)
          * F.lit(STATUTE_MILES_PER_NAUTICAL_MILE) * F.lit(KM_PER_STATUTE_MILE))
    missing = la1.isNull() | lo1.isNull() | la2.isNull() | lo2.isNull()
    return (F.when(missing, F.lit(None).cast("double"))
             .when((la1 == la2) & (lo1 == lo2), F.lit(0.0)).otherwise(km))
