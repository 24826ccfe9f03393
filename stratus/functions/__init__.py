"""Column expressions: rounding, exact means, names and slugs, JSON numbers, geometry."""

from stratus.functions.expressions import (
    city_from_file,
    clean_double,
    exact_corr_2dp,
    exact_mean,
    nearest_mean,
    exact_stddev_2dp,
    exact_sum,
    haversine_km,
    is_decimal_text,
    json_object,
    keep_when,
    round2,
    scrub_api_key,
    slug,
    store_slug,
    title_case,
)
