"""Normalization of carrier names, city names and data source codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abbreviations of "formerly known as" and "doing business as" used in legal names.
FORMER_NAME_MARKERS = ("fka", "f/k/a")
TRADE_NAME_MARKERS = ("dba", "d/b/a")

# The data source codes of the traffic reports and their published labels.
DATA_SOURCE_LABELS = {
    "DU": "Domestic US Carriers Only",
    "DF": "Domestic Foreign Carriers",
    "IF": "International Foreign Carriers",
    "IU": "International US Carriers Only",
}


def trade_name(legal_name: Column) -> Column:
    """The name that a carrier trades under: "New fka Old" gives "New", "Legal dba Brand" gives "Brand".

    A marker cuts only where it stands between blanks. A former-name marker anywhere in the text, even inside
    a word, switches the trade-name rule off. Case matters and nothing is trimmed.
    """
    fka_pattern = "|".join(FORMER_NAME_MARKERS)
    dba_pattern = "|".join(TRADE_NAME_MARKERS)
    without_former_names = F.regexp_replace(
        legal_name, f"(?s) (?:{fka_pattern}) .*", ""
    )
    without_legal_names = F.regexp_replace(
        legal_name, f"(?s)^(?:.*? (?:{dba_pattern}) )++", ""
    )
    return (
        F.when(_contains_marker(legal_name, FORMER_NAME_MARKERS), without_former_names)
        .when(_contains_marker(legal_name, TRADE_NAME_MARKERS), without_legal_names)
        .otherwise(legal_name)
    )


def city_of(city_and_state: Column) -> Column:
    """Return the text before the first comma of "City, ST", or the whole string if it has no comma."""
    return F.substring_index(city_and_state, ",", 1)


def lookup_label(code: Column, labels: Mapping[str, str]) -> Column:
    """Look up a code's label by exact match, returning null for unknown codes."""
    return F.try_element_at(
        F.create_map(*[F.lit(text) for pair in labels.items() for text in pair]), code
    )


def _contains_marker(text: Column, markers: tuple[str, str]) -> Column:
    short_form, long_form = markers
    return text.contains(short_form) | text.contains(long_form)
