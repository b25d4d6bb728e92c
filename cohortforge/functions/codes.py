"""ICD code-prefix matching as built-in column expressions.

Matching is on the code as stored: case-sensitive and untrimmed, so ``c509``
and `` C509`` do not match ``C50``; a null code never matches. All presets use
three-character prefixes, so one ``substring(code, 1, 3) IN (...)`` per prefix
length replaces a pass per prefix; Spark turns long lists into a hash set.

Given a column name, the predicates are built as one SQL expression; given a
Column, from column calls (one per literal, slower to build for long lists).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _by_length(prefixes: Iterable[str]) -> dict[int, list[str]]:
    out: dict[int, list[str]] = {}
    for p in prefixes:
        out.setdefault(len(p), []).append(p)
    return out


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def starts_with_any(code: Column | str, prefixes: Iterable[str]) -> Column:
    """True when ``code`` starts with one of ``prefixes``; false for null."""
    if isinstance(code, str):
        return F.expr(f"coalesce({prefix_sql(_quoted(code), prefixes)}, false)")
    conds = [F.substring(code, 1, n).isin(ps) for n, ps in sorted(_by_length(prefixes).items())]
    if not conds:
        return F.lit(False)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def matched_prefix(code: Column, prefixes: Iterable[str]) -> Column:
    """The prefix of ``code`` found in ``prefixes`` (longest first), else null."""
    out = F.lit(None).cast("string")
    for n, ps in sorted(_by_length(prefixes).items()):
        head = F.substring(code, 1, n)
        out = F.when(head.isin(ps), head).otherwise(out)
    return out


def prefix_group(code: Column | str, groups: Mapping[str, Iterable[str]]) -> Column:
    """The name of the first group whose prefixes match ``code``, else null."""
    if isinstance(code, str):
        arms = " ".join(f"WHEN coalesce({prefix_sql(_quoted(code), ps)}, false) THEN {_string_sql(name)}"
                        for name, ps in groups.items())
        return F.expr(f"CASE {arms} ELSE CAST(NULL AS STRING) END") if arms else F.lit(None).cast("string")
    out = F.lit(None).cast("string")
    for name, ps in reversed(list(groups.items())):
        out = F.when(starts_with_any(code, ps), F.lit(name)).otherwise(out)
    return out


def _string_sql(v: str) -> str:
    """A code or group name as a SQL string literal; quotes and backslashes are refused
    (their escapes differ between SQL dialects, and codes never hold them)."""
    if "'" in v or "\\" in v:
        raise ValueError(f"code text may not hold quotes or backslashes: {v!r}")
    return "'" + v + "'"


def prefix_sql(column: str, prefixes: Iterable[str]) -> str:
    """The same predicate as SQL text, valid in Spark SQL and DuckDB."""
    parts = []
    for n, ps in sorted(_by_length(prefixes).items()):
        items = ", ".join(_string_sql(p) for p in ps)
        parts.append(f"substr({column}, 1, {n}) IN ({items})")
    return "(" + " OR ".join(parts) + ")" if parts else "FALSE"
