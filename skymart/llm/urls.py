"""Column expressions for parsing URLs and extracting the alias URLs that a page declares."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skymart.llm.text import lower_ascii

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"^(?:utm_\w+|gclid|fbclid)="
# Also match comments and scripts, so that tags inside them are skipped.
_HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?([^"'\s]+)"""


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` to the next ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path, excluding the query string and fragment; empty if there is no ``://``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Strip the URL parts that servers typically redirect or ignore. URLs without a host are returned unchanged.

    Removes the scheme, credentials, ``www.``, default ports, trailing dots and slashes, tracking parameters and
    the fragment.
    """
    host = F.regexp_replace(
        extract_host(url), r"^(?:[^@]*+@)?(?:www\.)?|\.?(?::80|:443)?$", ""
    )
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    normalized = F.concat(
        F.lit("://"),
        host,
        F.rtrim(extract_path(url), F.lit("/")),
        F.lit("?"),
        F.array_join(query_params, "&"),
    )
    return F.when(_extract_url_part(url, 1) != "", normalized).otherwise(url)


def extract_alias_urls(url: Column, html: Column) -> Column:
    """Extract canonical link and meta refresh targets from anywhere in ``html``, resolved against ``url``."""
    tags = F.regexp_extract_all(
        F.coalesce(html, F.lit("")), F.lit(_HEAD_TAGS_PATTERN), 1
    )
    targets = F.array_remove(
        F.array_distinct(F.transform(tags, _extract_target_url)), ""
    )
    return F.transform(targets, lambda target: resolve_url(url, target))


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against the ``base`` URL."""
    origin, path = F.regexp_extract(base, r"^[^/]*//[^/?#]*", 0), extract_path(base)
    reference_path, query_and_fragment = (
        F.regexp_extract(reference, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = F.when(reference_path.startswith("/"), "").otherwise(
        F.regexp_extract(path, r"(?s)^.*/", 0)
    )
    return (
        F.when(reference.rlike(_SCHEME_PATTERN), reference)
        .when(
            reference.startswith("//"),
            F.concat(F.regexp_extract(base, _SCHEME_PATTERN, 0), reference),
        )
        .when(reference.startswith("#"), base)
        .when(reference.startswith("?"), F.concat(origin, path, reference))
        .otherwise(
            F.concat(
                origin,
                _remove_dot_segments(F.concat(base_dir, reference_path)),
                query_and_fragment,
            )
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _extract_target_url(tag: Column) -> Column:
    target = F.concat(
        F.regexp_extract(tag, _CANONICAL_LINK_PATTERN, 1),
        F.regexp_extract(tag, _META_REFRESH_PATTERN, 1),
    )
    return F.replace(target, F.lit("&amp;"), F.lit("&"))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.aggregate(
        F.split(F.ltrim(path, F.lit("/")), "/"),
        F.array().cast("array<string>"),
        apply_segment,
    )
    return F.concat(F.lit("/"), F.array_join(segments, "/"))
