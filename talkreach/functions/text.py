"""Text cleaning expressions for addresses and codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end: spaces, tabs, line breaks and Unicode spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+\z"

# Characters after which title case starts a new word.
_WORD_BREAKS = (" ", "-", ".")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zip5(c) -> Column:
    """First five characters of a ZIP text; no padding or validation."""
    return F.substring(_col(c), 1, 5)


def trim_text(c) -> Column:
    """Removes white space, Unicode spaces included, from both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def blank_to_null(c) -> Column:
    """Empty text becomes null."""
    return F.nullif(_col(c), F.lit(""))


def trim_blank(c) -> Column:
    """Trims both ends, then turns text that is left empty into null."""
    return blank_to_null(trim_text(c))


def title_case(c) -> Column:
    """Upper-cases the first letter of each word and lower-cases the rest.

    Words split at spaces, hyphens and periods but not at apostrophes, so
    ``WINSTON-SALEM`` gives ``Winston-Salem`` and ``O'DARA`` gives ``O'dara``.
    """
    chars = F.split(F.lower(_col(c)), "")
    breaks = F.array(*[F.lit(b) for b in _WORD_BREAKS])
    titled = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | F.array_contains(breaks, F.element_at(chars, i)), F.upper(ch)
        ).otherwise(ch),
    )
    return F.when(_col(c).isNotNull(), F.array_join(titled, ""))


def county_id(state_code, county_code) -> Column:
    """State and county codes pasted together, a missing part written NA."""
    return F.concat(
        F.coalesce(_col(state_code), F.lit("NA")), F.coalesce(_col(county_code), F.lit("NA"))
    )


def address_key(street, city, state, zip_code) -> Column:
    """Geocoder lookup key: the parts joined by ', ', null parts written NA,
    with the first '#' removed."""
    parts = [F.coalesce(_col(p), F.lit("NA")) for p in (street, city, state, zip_code)]
    return F.regexp_replace(F.concat_ws(", ", *parts), "^([^#]*)#", "$1")
