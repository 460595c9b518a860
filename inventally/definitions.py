"""Built-in sector rules, country blocs and missing-value markers.

Operators use these as default arguments, so callers can override any of them.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CodeRule:
    """Matches classification (IPC) codes that start with ``subclass``, optional whitespace, then a prefix.

    ``skip_zeros`` allows leading zeros before the prefix. If there are no prefixes, the whole
    subclass matches. Anything may follow the prefix, so ``1`` also matches ``15/00``.
    """

    subclass: str
    prefixes: tuple[str, ...] = ()
    skip_zeros: bool = False


@dataclass(frozen=True)
class CodeGroup:
    """A taxonomy group: the codes that match an ``include`` rule and no ``exclude`` rule."""

    number: int
    label: str
    include: tuple[CodeRule, ...]
    exclude: tuple[CodeRule, ...] = ()


@dataclass(frozen=True)
class Bloc:
    """A set of countries, with a label for long-format tables and a column name for wide-format tables."""

    label: str
    column: str
    countries: tuple[str, ...]


def parse_code_rules(*lines: str, skip_zeros: bool = False) -> tuple[CodeRule, ...]:
    """Parse one rule per line, written as a subclass followed by its prefixes, such as ``"G01V 3 8 15"``."""
    return tuple(
        CodeRule(subclass, tuple(prefixes), skip_zeros)
        for subclass, *prefixes in map(str.split, lines)
    )


def _format_subgroup_range(main_group: int, first: int, last: int) -> str:
    return " ".join(
        f"{main_group}/{subgroup:02d}" for subgroup in range(first, last + 1)
    )


# The authority under which international (PCT) applications are published.
INTERNATIONAL_OFFICE_CODE = "WO"

# IPC codes that define the biotechnology sector.
BIOTECH_RULES = parse_code_rules(
    "A01H 1/ 4/",
    "A01K 67/",
    "A61K 38/ 39/ 48/",
    "C02F 3/34",
    "C07G 11/ 13/ 15/",
    "C07K 4/ 14/ 16/ 17/ 19/",
    skip_zeros=True,
) + parse_code_rules(
    f"A61K {_format_subgroup_range(35, 12, 79)}",
    "C12M",
    "C12N",
    "C12P",
    "C12Q",
    f"C40B 10/ {_format_subgroup_range(40, 2, 8)} 50/06",
    "G01N 27/327 33/53 33/54 33/55 33/57 33/68 33/74 33/76 33/78 33/88 33/92",
    f"G06F {_format_subgroup_range(19, 10, 18)} {_format_subgroup_range(19, 20, 24)}",
)

# The 13 information and communication technology (ICT) groups in order of precedence: a code is
# assigned to the first matching group. Security and mobile communication come before
# high-speed networks because they are carved out of the same subclasses.
ICT_TAXONOMY = (
    CodeGroup(
        3,
        "Security",
        parse_code_rules(
            "G06F 12/14 21",
            "G06K 19",
            "G06Q 20",
            "G07F 7/08 7/12",
            "G07G 1/12 1/14",
            "G09C",
            "G11C 8/20",
            "H04K",
            "H04L 9 12/14",
            "H04M 1/66 1/67 1/68 1/69 1/70 1/727",
            "H04N 7/167 7/171",
            "H04W 4/24 12",
        ),
    ),
    CodeGroup(2, "Mobile communication", parse_code_rules("H04B 7/", "H04W")),
    CodeGroup(
        1,
        "High-speed network",
        parse_code_rules(
            "H03K",
            "H03L",
            "H03M",
            "H04B 1/00 1/68 1/69 1/71 1/72 3 17",
            "H04H",
            "H04J",
            "H04L",
            "H04M 3 13 19 99",
            "H04Q",
        ),
    ),
    CodeGroup(
        4,
        "Sensor and device network",
        parse_code_rules(
            "G08B 1/08 3/10 5/ 7/06 13/18 13/19 13/22 25 26 27",
            "G08C",
            "G08G 1/01 1/06",
            "H04B 1/59 5",
        ),
    ),
    CodeGroup(
        5,
        "High-speed computing",
        parse_code_rules("G06F 5 7 9 11 13 15/00 15/16 15/17 15/18 15/76 15/82"),
    ),
    CodeGroup(
        6,
        "Large-capacity storage",
        parse_code_rules(
            "G06F 3/06 3/08 12", "G06K 1 7 13", "G11B", "G11C", "H04N 5/78 5/90"
        ),
    ),
    CodeGroup(
        7,
        "Large-capacity information analysis",
        parse_code_rules(
            "G06F 17/00 17/10 17/30 17/40 17/50 19", "G06Q 10 30 40 50 90 99", "G08G"
        ),
        exclude=parse_code_rules("G08G 1/0962 1/0969"),
    ),
    CodeGroup(
        8,
        "Cognition and meaning understanding",
        parse_code_rules(
            "G06F 17/20 17/28", "G06K 9", "G06T 7", "G10L 13/027 15 17 25/63 25/66"
        ),
    ),
    CodeGroup(
        9,
        "Human interface",
        parse_code_rules(
            "G06F 3/01 3/0489 3/14 3/153 3/16",
            "G06K 11",
            "G06T 11/80",
            "G08G 1/0962",
            "G09B 5 7 9",
            "H04M 1",
        ),
    ),
    CodeGroup(
        10,
        "Imaging and sound",
        parse_code_rules("G06T", "G09G", "G10L", "H04N", "H04R", "H04S"),
    ),
    CodeGroup(
        11,
        "Information communication device",
        parse_code_rules(
            "B81B 7/02",
            "B82Y 10",
            "G02B 6",
            "G02F",
            "H01B 11",
            "H01L 21 25 27 29 33 43",
            "H01P",
            "H01Q",
            "H01S 5",
            "H03B",
            "H03C",
            "H03D",
            "H03F",
            "H03G",
            "H03H",
            "H03J",
        ),
    ),
    CodeGroup(12, "Electronic measurement", parse_code_rules("G01S", "G01V 3 8 15")),
    CodeGroup(
        13,
        "Others",
        parse_code_rules(
            "G06E",
            "G06F 1 3/00 3/05 3/09 3/12 3/13 3/18",
            "G06G 7",
            "G06J",
            "G06K 15 17",
            "G06N",
            "H04M 15 17",
        ),
    ),
)

# The 27 member states of the European Union, counted as members in every year.
EU27 = tuple(
    "AT BE BG CY CZ DE DK EE ES FI FR GR HR HU IE IT LT LU LV MT NL PL PT RO SE SI SK".split()
)

# Default report blocs. The registry uses both UK and GB for the United Kingdom.
REPORT_BLOCS = (
    Bloc("US", "us", ("US",)),
    Bloc("JP", "jp", ("JP",)),
    Bloc("CN", "cn", ("CN",)),
    Bloc("UK", "uk", ("UK", "GB")),
    Bloc("EU27", "eu27", EU27),
)
REST_OF_WORLD = Bloc("Rest of World", "rest_of_world", ())

# Strings treated as missing in the registry, matching the default NA values in pandas.
# They include "NA", so Namibia is excluded from the counts by default.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
NAMIBIA_COUNTRY_CODE = "NA"
