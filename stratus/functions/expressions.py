"""JVM-side column expressions used across the job.

All of these are built-in Spark functions composed into Columns, so they stay
inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON number or a string holding one: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: Column | str) -> Column:
    """The value as a DOUBLE with NaN turned into NULL."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def round2(c: Column | str) -> Column:
    """Round to 2 places the way the star build does.

    x * 100 is rounded to the nearest integer with ties to even, then divided
    by 100 in double precision; adding 0.0 turns -0.0 into 0.0.
    """
    c = _col(c)
    return F.rint(c * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def exact_sum(c: Column | str, wide: bool = False) -> Column:
    """Sum in DECIMAL, so the result does not depend on row order.

    ``wide=False`` keeps six places, enough for values written with a few
    decimals; ``wide=True`` keeps eighteen, for long stored means.
    """
    dtype = "decimal(38,18)" if wide else "decimal(18,6)"
    return F.sum(_col(c).try_cast(dtype))


def exact_mean(c: Column | str, wide: bool = False) -> Column:
    """Mean of the non-null values computed from an exact decimal sum.

    The decimal sum is converted to the nearest double once and divided by the
    count, so every partitioning of the data gives the same double. NULL when
    there are no values.
    """
    c = _col(c)
    return F.try_divide(exact_sum(c, wide).cast("double"), F.count(c).cast("double"))


def _millionths(c: Column) -> Column:
    """A DOUBLE rounded to six places, as a whole number of millionths; NULL from 1e12 on.

    Below 1e9, a value that equals its nearest millionth needs no decimal arithmetic, which is slow.
    """
    nearest = F.rint(c * F.lit(1e6))
    has_six_places = (F.abs(c) < 1e9) & (nearest / F.lit(1e6) == c)
    rounded = c.try_cast("decimal(18,6)") * F.lit(1_000_000)
    return F.when(has_six_places, nearest.cast("long")).otherwise(rounded.cast("long"))


def nearest_mean(c: Column | str) -> Column:
    """The double nearest to the true mean of values with at most six places.

    Sum and count are both scaled to whole numbers, which doubles hold exactly,
    so only the division rounds. The upper and lower halves of the numbers are
    summed apart, so that no sum overflows. NULL when there are no values.
    """
    whole = _millionths(_col(c))
    upper = F.sum(F.shiftright(whole, 32)).cast("decimal(20,0)")
    lower = F.sum(whole.bitwiseAND(F.lit(0xFFFFFFFF))).cast("decimal(20,0)")
    total = (upper * F.lit(1 << 32).cast("decimal(10,0)") + lower).cast("double")
    return F.try_divide(total, (F.count(whole) * F.lit(1_000_000)).cast("double"))


def slug(city: Column | str) -> Column:
    """File slug of a city name: spaces become '_' and letters are lower-cased."""
    return F.lower(F.translate(_col(city), " ", "_"))


def store_slug(file_name: Column | str) -> Column:
    """Slug of a store file: the name without its leading 'meteo_' and trailing '.csv'."""
    return F.regexp_extract(_col(file_name), r"(?s)^meteo_(.*)\.csv$", 1)


def title_case(c: Column | str) -> Column:
    """Upper-case a letter that starts the text or follows a non-letter; lower-case the rest.

    The text is split into runs of letters and runs of non-letters (Unicode
    classes), and each run gets its first character upper-cased and the rest
    lower-cased. Non-letter runs have no case, so only letter runs change.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), F.lit(1))
    titled = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.array_join(titled, "")


def city_from_file(file_name: Column | str) -> Column:
    """Display name rebuilt from a store file name.

    Every 'meteo_' and every '.csv' is removed, each '_' becomes a space, and
    the result is title-cased, so 'meteo_saint-rolomi.csv' gives 'Saint-Rolomi'.
    """
    stripped = F.replace(F.replace(_col(file_name), F.lit("meteo_"), F.lit("")), F.lit(".csv"), F.lit(""))
    return title_case(F.translate(stripped, "_", " "))


def json_object(text: Column | str, ddl: str) -> Column:
    """The text parsed as one JSON object of type ``ddl``; NULL for anything else.

    The parser ignores what follows a complete value. Inside brackets such text
    is an error, unless it closes the bracket itself, so two kinds are tried.
    """
    text = _col(text)
    whole = F.json_object_keys(F.concat(F.lit('{"":'), text, F.lit("}"))).isNotNull()
    return F.get(F.when(whole, F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{ddl}>")), F.lit(0))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a decimal number (JSON number syntax, optional exponent)."""
    return _col(c).rlike(DECIMAL_TEXT)


def scrub_api_key(c: Column | str) -> Column:
    """Replace the value of every 'appid=' query parameter with '***'."""
    return F.regexp_replace(_col(c), r"(appid=)[^&\s#\"']*", "$1***")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = 6371.0) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _hundredths(c: Column) -> Column:
    return F.rint(c * F.lit(100.0)).cast("decimal(20,0)")


def exact_stddev_2dp(c: Column | str) -> Column:
    """Sample standard deviation of values with two decimals, from exact integer sums.

    Values are scaled to whole hundredths, so n, the sum and the sum of
    squares are exact and the result is the same for every partitioning.
    NULL when fewer than two values exist.
    """
    c = _col(c)
    x = _hundredths(c)
    n = F.count(c).cast("decimal(20,0)")
    num = n * F.sum(x * x) - F.sum(x) * F.sum(x)
    var = num.cast("double") / (n * (n - 1)).cast("double")
    return F.when(F.count(c) >= 2, F.sqrt(F.greatest(var, F.lit(0.0))) / F.lit(100.0))


def exact_corr_2dp(a: Column | str, b: Column | str) -> Column:
    """Pearson correlation of two-decimal values over rows where both exist, from exact sums.

    NULL when fewer than two rows have both values or either side is constant.
    """
    a, b = _col(a), _col(b)
    both = a.isNotNull() & b.isNotNull()
    x = F.when(both, _hundredths(a))
    y = F.when(both, _hundredths(b))
    n = F.count(x).cast("decimal(20,0)")
    sxy = n * F.sum(x * y) - F.sum(x) * F.sum(y)
    sxx = n * F.sum(x * x) - F.sum(x) * F.sum(x)
    syy = n * F.sum(y * y) - F.sum(y) * F.sum(y)
    denom = F.sqrt(sxx.cast("double")) * F.sqrt(syy.cast("double"))
    return F.when((F.count(x) >= 2) & (sxx > 0) & (syy > 0), sxy.cast("double") / denom)


def keep_when(df, cond: Column, columns: list[str]):
    """Rows of ``df`` where ``cond`` holds, as a generator rather than a Filter.

    A Filter over parsed columns is pushed below the projection that parses,
    with the parse expressions copied into the predicate, so a JSON body would
    be parsed once per reference. Emitting the kept rows from ``inline`` keeps
    the parse in one projection, evaluated once per row.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*[F.col(c) for c in columns])))))
