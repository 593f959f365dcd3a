"""Column-level helpers built only from built-in Spark SQL functions."""

from transitlake.functions.geo import distance_km
from transitlake.functions.jsonpath import (as_boolean, as_double, as_int, as_plain_text, as_text,
                                            computed_once, has_keys, is_object, json_elements, json_field,
                                            json_truthy, with_json)
from transitlake.functions.timefmt import (hhmm_to_hhmmss, instant_to_wall, parse_instant,
                                           parse_stamp, stamp_in_name, wall_seconds)
from transitlake.functions.text import (base_name, replace_extension, route_sign_concat,
                                        route_sign_prefix, url_spaces)

__all__ = [
    "as_boolean", "as_double", "as_int", "as_plain_text", "as_text", "has_keys", "is_object",
    "json_elements", "json_field", "json_truthy", "with_json", "computed_once",
    "hhmm_to_hhmmss", "instant_to_wall", "parse_instant", "parse_stamp",
    "stamp_in_name", "wall_seconds", "distance_km", "base_name", "replace_extension", "route_sign_concat", "route_sign_prefix",
    "url_spaces",
]
