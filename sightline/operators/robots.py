"""Apply the robots exclusion protocol (RFC 9309) for user agent ``*`` to a DataFrame of URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.urls import request_target
from sightline.operators.skew import lookup_join

# Each robots.txt is first reduced to one directive per line, without comments. A group is then a
# sequence of user-agent lines followed by their rules.
_DIRECTIVE = (
    r"(?i)(?:\A\uFEFF?|[\r\n])[ \t]*((?:user-agent|allow|disallow)[ \t]*:[^#\r\n]*)"
)
_GROUP = r"(?im)((?:^user-agent[^\n]*\n?)++(?:^(?:dis)?allow[^\n]*\n?)*+)"
_WILDCARD_AGENT = r"(?im)^user-agent[ \t]*:[ \t]*\*[ \t]*$"
_RULE = r"(?im)^{}[ \t]*:[ \t]*(\S(?:[^\n]*\S)?)"

# Matches a percent sign that starts no valid escape, or that encodes a reserved character or "%".
_RESERVED_ESCAPE = r"(?i)%(?![0-9a-f]{2})|%(?=2[1345-9abcf]|3[abdf]|40|5[bd])"


def _normalize_path_sql(path_sql: str) -> str:
    """Build SQL that decodes the percent escapes that do not change the meaning of a path."""
    escaped_sql = (
        f"replace(regexp_replace({path_sql}, r'{_RESERVED_ESCAPE}', '%25'), '+', '%2B')"
    )
    return f"if(contains({path_sql}, '%'), coalesce(try_url_decode({escaped_sql}), {path_sql}), {path_sql})"


def parse_robots_rules(robots_df: DataFrame) -> DataFrame:
    """Return each ``host``'s ``allow`` and ``disallow`` patterns from all ``*`` agent groups."""
    directives_sql = rf"array_join(regexp_extract_all(body, r'{_DIRECTIVE}'), '\n')"
    groups_sql = f"regexp_extract_all({directives_sql}, r'{_GROUP}')"
    wildcard_groups_sql = rf"array_join(filter({groups_sql}, lines -> lines RLIKE r'{_WILDCARD_AGENT}'), '\n') AS ours"
    pattern_exprs = (
        f"transform(regexp_extract_all(ours, r'{_RULE.format(rule_type)}'),"
        f" pattern -> {_normalize_path_sql('pattern')}) AS {rule_type}"
        for rule_type in ("allow", "disallow")
    )
    return robots_df.selectExpr("host", wildcard_groups_sql).selectExpr(
        "host", *pattern_exprs
    )


def _longest_match_sql(patterns_col: str) -> str:
    """Build SQL for the length of the longest pattern matching ``_target``, or 0 if none match."""
    escaped_sql = r"regexp_replace(pattern, r'([^\w*$]|\$(?!\z))', r'\\$1')"
    # Turn every wildcard but the last into a lazy atomic group to prevent backtracking.
    atomic_sql = rf"regexp_replace({escaped_sql}, r'\*([^*]*)(?=\*)', '(?>.{{0,}}?$1)')"
    matches_sql = rf"""if(contains(pattern, '*') OR endswith(pattern, '$'),
        _target RLIKE r'(?s)\A' || replace({atomic_sql}, '*', '.*'),
        startswith(_target, pattern))"""
    lengths_sql = f"transform({patterns_col}, pattern -> if({matches_sql}, octet_length(pattern), 0))"
    return f"coalesce(array_max({lengths_sql}), 0)"


def with_permission(urls_df: DataFrame, robots_df: DataFrame) -> DataFrame:
    """Add ``allowed`` to rows of ``url`` and ``host``, based on each host's robots.txt ``body``.

    The longest matching rule applies and allow wins ties. A host without rules allows all URLs.
    """
    allowed_sql = f"{_longest_match_sql('allow')} >= {_longest_match_sql('disallow')}"
    return (
        lookup_join(urls_df, parse_robots_rules(robots_df), ["host"])
        .withColumn("_target", request_target("url"))
        .withColumn("_target", F.expr(_normalize_path_sql("_target")))
        .selectExpr(
            *urls_df.columns, f"{allowed_sql} OR _target = '/robots.txt' AS allowed"
        )
    )
