"""Match and classify IPC codes such as ``C12N15/09``. Matching is case-sensitive and codes are not trimmed."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from inventally.definitions import CodeGroup, CodeRule
from inventally.functions.general import accepts_name

# Whitespace allowed after a subclass. Java's \s would also match the vertical tab.
_CODE_WHITESPACE = " \t\n\f\r"
_CODE_WHITESPACE_PATTERN = r"[ \t\n\f\r]*"


def rule_pattern(rule: CodeRule) -> str:
    """Build the regex for the code prefixes that a rule matches."""
    if not rule.prefixes:
        return re.escape(rule.subclass)
    zeros = "0*" if rule.skip_zeros else ""
    return f"{re.escape(rule.subclass)}{_CODE_WHITESPACE_PATTERN}{zeros}(?:{'|'.join(map(re.escape, rule.prefixes))})"


def _build_rules_pattern(rules: Sequence[CodeRule]) -> str:
    return f"(?:{'|'.join(map(rule_pattern, rules))})" if rules else "(?!)"


def _in_subclasses(code: Column, rules: Sequence[CodeRule]) -> Column:
    """Prefilter by subclass. Most codes are outside every rule's subclass, so this set lookup skips their regex match."""
    width = min((len(rule.subclass) for rule in rules), default=0)
    return F.substring(code, 1, width).isin(
        sorted({rule.subclass[:width] for rule in rules})
    )


@accepts_name
def matches_rules(code: Column, rules: Sequence[CodeRule]) -> Column:
    """Return whether a code matches any of the rules, using a single anchored regex."""
    return _in_subclasses(code, rules) & code.rlike(f"^{_build_rules_pattern(rules)}")


def matches_stored_rule(
    code: Column, subclass: Column, prefix: Column, skip_zeros: Column
) -> Column:
    """Return whether a code matches a rule stored in a table, without compiling a regex per row.

    The prefix may start within or immediately after the whitespace and zero padding that follows
    the subclass, so only the position of its first occurrence needs checking.
    """
    suffix = code.substr(F.length(subclass) + 1, F.length(code))
    trimmed = F.ltrim(suffix, F.lit(_CODE_WHITESPACE))
    unpadded = F.when(skip_zeros, F.ltrim(trimmed, F.lit("0"))).otherwise(trimmed)
    return code.startswith(subclass) & F.position(prefix, suffix).between(
        1, F.length(suffix) - F.length(unpadded) + 1
    )


@accepts_name
def classify_code(code: Column, taxonomy: Sequence[CodeGroup]) -> Column:
    """Return the number of the first matching group, or null if none matches."""
    patterns = [
        f"^(?!{_build_rules_pattern(group.exclude)}){_build_rules_pattern(group.include)}"
        for group in taxonomy
    ]
    first_match = F.coalesce(
        *(
            F.when(code.rlike(pattern), group.number)
            for pattern, group in zip(patterns, taxonomy)
        )
    )
    return F.when(
        _in_subclasses(code, [rule for group in taxonomy for rule in group.include]),
        first_match,
    )


@accepts_name
def code_groups(codes: Column, taxonomy: Sequence[CodeGroup]) -> Column:
    """Map each code in an array to its group number, or to null if it is outside the taxonomy."""
    return F.transform(codes, lambda code: classify_code(code, taxonomy))


@accepts_name
def primary_category(codes: Column, taxonomy: Sequence[CodeGroup]) -> Column:
    """Return the lowest group number for an array of codes, or null if no code has a group."""
    return F.array_min(code_groups(codes, taxonomy))


@accepts_name
def any_code_matches(codes: Column, rules: Sequence[CodeRule]) -> Column:
    """Return whether any code in an array matches the rules; false for a null or empty array."""
    return F.exists(codes, lambda code: matches_rules(code, rules)).eqNullSafe(True)


@accepts_name
def distinct_code_count(codes: Column) -> Column:
    """Count the distinct non-null codes in an array."""
    return _size_or_zero(F.array_distinct(F.array_compact(codes)))


@accepts_name
def matched_code_count(codes: Column, rules: Sequence[CodeRule]) -> Column:
    """Count the codes in an array that match the rules. Unlike ``distinct_code_count``, this includes duplicates."""
    return _size_or_zero(F.filter(codes, lambda code: matches_rules(code, rules)))


@accepts_name
def subclass_of(code: Column) -> Column:
    """Return a code's first four characters if they form an IPC subclass, otherwise null.

    The pattern allows 8 x 100 x 26 values, which bounds the cardinality of any set of subclasses.
    """
    return F.when(code.rlike("^[A-H][0-9]{2}[A-Z]"), F.substring(code, 1, 4))


def _size_or_zero(values: Column) -> Column:
    return F.coalesce(F.array_size(values), F.lit(0)).cast("bigint")
