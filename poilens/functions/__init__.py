"""Column expressions shared by the operators. All run inside the JVM."""

from poilens.functions.geo import (
    EARTH_RADIUS_KM, BBox, STUDY_AREA, haversine_km, valid_coordinates, in_bbox,
    mercator_x, mercator_y, mercator_cell,
)
from poilens.functions.labels import has_tag_key, brand_label
from poilens.functions.text import fold_name

__all__ = [
    "EARTH_RADIUS_KM", "BBox", "STUDY_AREA", "haversine_km", "valid_coordinates",
    "in_bbox", "mercator_x", "mercator_y", "mercator_cell", "has_tag_key",
    "brand_label", "fold_name",
]
