"""Text helpers: city slugs, request URLs, lake object names, summary numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BASE_URL = "https://weather.example/data/2.5/weather"


def strip_blank(text: Column) -> Column:
    """Leading and trailing white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def city_slug(city: Column) -> Column:
    """Snapshot slug: each space becomes ``_``, then lower case; accents kept."""
    return F.lower(F.replace(city, F.lit(" "), F.lit("_")))


def snapshot_key(slug: Column) -> Column:
    return F.concat(F.lit("weather_data/"), slug, F.lit(".json"))


def percent_encode(text: Column) -> Column:
    """UTF-8 percent-encoding with a space as ``%20``.

    Letters, digits and ``_.-~`` stay as they are; everything else, ``/``
    included, is encoded.
    """
    encoded = F.url_encode(text)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def request_url(city: Column, base: str = DEFAULT_BASE_URL) -> Column:
    """Current-weather URL with metric units. The API key is added at send time."""
    return F.concat(F.lit(base + "?q="), percent_encode(city), F.lit("&units=metric"))


def lake_folder(source: Column, dt: Column, hour: Column) -> Column:
    return F.format_string("weather/source=%s/dt=%s/hour=%s", source, dt, hour)


def round_tag(ts: Column) -> Column:
    """UTC tag of a polling round, ``yyyyMMddTHHmmss``."""
    return F.date_format(ts, "yyyyMMdd'T'HHmmss")


def short_hash(*parts: Column) -> Column:
    """Eight hex digits derived from the parts, stable across reruns."""
    return F.substring(F.md5(F.concat_ws("|", *[p.cast("string") for p in parts])), 1, 8)


def python_number(x: Column) -> Column:
    """A double printed the way a Python float prints: the shortest text that
    reads back to it, ``.0`` kept for whole numbers, an exponent such as
    ``1e-05`` or ``1.5e+16`` below 1e-4 and from 1e16 on, ``None`` for null."""
    magnitude = F.abs(x)
    fixed = F.regexp_replace(
        F.regexp_replace(x.cast("decimal(38,21)").cast("string"), "0+$", ""), r"\.$", ".0"
    )
    java = x.cast("string")
    mantissa = F.regexp_replace(F.regexp_extract(java, r"^(-?[0-9.]+)E", 1), r"\.0$", "")
    exponent = F.regexp_extract(java, r"E(-?[0-9]+)$", 1).cast("int")
    scientific = F.concat(
        mantissa, F.lit("e"), F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exponent).cast("string"), 2, "0"),
    )
    return (
        F.when(x.isNull(), F.lit("None"))
        .when(F.isnan(x), F.lit("nan"))
        .when(magnitude == F.lit(float("inf")), F.when(x > 0, F.lit("inf")).otherwise(F.lit("-inf")))
        .when(x == F.lit(0.0), F.when(java.startswith("-"), F.lit("-0.0")).otherwise(F.lit("0.0")))
        .when((magnitude < F.lit(1e-4)) | (magnitude >= F.lit(1e16)), scientific)
        .otherwise(fixed)
    )
