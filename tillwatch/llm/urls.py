"""Column expressions for parsing and resolving URLs and extracting alias links from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.llm.corpus import WHITE_SPACE, ascii_lower

_ADDRESS = r"://([^/?#]*)([^?#]*)([^#]*)"

# Also match comments and scripts, so that tags inside them are skipped.
_TAGS = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^>]*+))"
_REFRESH_TARGET = r"""(?is)^[\s\d.]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def address(url: Column) -> Column:
    """Parse a URL into a `host` (ASCII-lowercased), `path`, `query` struct; all empty without `://`.

    The scheme and fragment are dropped because they do not identify a different page.
    """
    host, path, query = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, group)
        for group in (1, 2, 3)
    )
    return F.struct(
        ascii_lower(host).alias("host"), path.alias("path"), query.alias("query")
    )


def extract_alias_targets(html: Column) -> Column:
    """Extract the unresolved target URLs of a page's canonical links and meta refresh tags."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
            r"(?i)\bcanonical\b"
        )
        is_refresh = tag.rlike("(?i)^meta") & (
            F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        )
        raw_target = F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh,
            F.regexp_extract(_extract_attribute(tag, "content"), _REFRESH_TARGET, 1),
        )
        return F.replace(
            F.btrim(raw_target, F.lit(WHITE_SPACE)), F.lit("&amp;"), F.lit("&")
        )

    def drop_empty(values: Column) -> Column:
        return F.filter(values, lambda value: value != "")

    return drop_empty(
        F.transform(
            drop_empty(F.regexp_extract_all(html, F.lit(_TAGS))), extract_target
        )
    )


def resolve_link(base: Column, link: Column) -> Column:
    """Resolve an absolute or relative link against the parsed URL `base` to an `address` struct."""
    host_prefix = F.concat(F.lit("://"), base["host"])
    base_dir = F.regexp_extract(base["path"], "(?s)^(.*)/", 1)
    target = address(
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .when(link.startswith("//"), F.concat(F.lit(":"), link))
        .when(link.startswith("/"), F.concat(host_prefix, link))
        .when(link.startswith("?"), F.concat(host_prefix, base["path"], link))
        .when(
            link.rlike(r"^(#|\z)"), F.concat(host_prefix, base["path"], base["query"])
        )
        .otherwise(F.concat(host_prefix, base_dir, F.lit("/"), link))
    )
    return target.withField("path", _remove_dot_segments(target["path"]))


def _remove_dot_segments(path: Column) -> Column:
    """Normalise a path by removing each `.`, and each `..` along with its preceding segment."""

    def replace_last_segment(acc: Column, part: Column) -> Column:
        last_segment = F.substring_index(acc, "/", -1)
        return F.concat(F.left(acc, F.length(acc) - F.length(last_segment) - 1), part)

    terminated_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    parts = F.split(F.regexp_replace(terminated_path, r"/\.(?=/)", ""), r"/\.\.(?=/)")
    return F.aggregate(parts, F.lit(""), replace_last_segment)


def _extract_attribute(tag: Column, name: str) -> Column:
    """Extract a tag's attribute value, which may be double-quoted, single-quoted or unquoted."""
    value_pattern = r"""["']?+((?<=")[^"]*|(?<=')[^']*|\S*)"""
    return F.regexp_extract(tag, rf"(?i)\s{name}\s*=\s*{value_pattern}", 1)
