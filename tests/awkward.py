"""Dirty test data for the input tables. All values, including the malformed ones, are synthetic.

Values are sampled from small pools to produce key collisions, conflicting documents and duplicate rows. The data
is skewed: one patent accounts for a third of the publications, registry records, changes and delivered lines.
"""

from __future__ import annotations

from random import Random

from tests.building import change, make_delivery, make_publication, record, rule

HOT_NUMBER = "WO-2003900000-A1"
HOT_PATENT = "WO2003900000"

_YEARS = (1979, 1998, 2002, 2011, 2012, 2015, 2021, 2023)
_MALFORMED_NUMBERS = (
    None,
    "",
    "WO-99",
    "wo-2011900001-a1",
    " WO-2011900001-A1",
    'WO-20119"00,01',
    "WO-2011𝟗0001-A1",
)
_EDGE_CASE_DATES = (
    None,
    0,
    999,
    1000,
    201004,
    -20100315,
    20109999,
    20100230,
    99991231,
    2**62,
)
_CODES = (
    *(
        "C12N15/09",
        "C07K 014/47",
        "A61K\t35/79",
        "A61K35/80",
        "G06F19/12",
        "C12Q",
        "c12n15/09",
        " C12N15/09",
    ),
    *(
        "H04W72/04",
        "H04W 12/06",
        "H04L29/06",
        "G06K15/00",
        "G08G1/0969",
        "G08G1/0962",
        "H04M15/00",
        "G06F 21/00",
    ),
    *(
        "H01M8/10",
        "H01M 008/02",
        "F03D1/00",
        "H02S40/12",
        "B60R21/00",
        "B60R\x0b21/00",
        "A.1B(1)",
        "Z99Z",
        "",
        None,
    ),
)
_COUNTRIES = (
    "US",
    "US",
    "US",
    "JP",
    "DE",
    "GB",
    "UK",
    "CN",
    "NA",
    "us",
    " US",
    "US ",
    'D"E',
    "a,b",
    "#1",
    "",
    None,
)
_SHARES = (
    "1",
    "0.5",
    ".25",
    " 0.125\t",
    "2.5E-1",
    "+1.",
    "1.5",
    "0",
    "-0.5",
    "0,5",
    "1d",
    "inf",
    "1e999",
    "",
    None,
)
_NAMES = (
    "Vel, Ana",
    "VEL, ANA",
    "Vel, A.",
    "Östby, Per",
    "Ko|ta, Jo",
    "Ko",
    "NULL",
    "",
    None,
)
_ADDRESSES = (
    "1 Elm Way, 100 Aville",
    "1 ELM WAY, 100 AVILLE",
    "ta, Jo|2 Oak",
    '2 "Oak"\tRoad',
    "2 Oak",
    "",
    None,
)
_APPLICANTS = ("Acme", " ACME ", "acmé", "Brill & Co", "Ωmega", " ", "", None)
_APPLICATIONS = (
    *(f"PCT/ZZ2010/{serial:06d}" for serial in range(25)),
    *["PCT/ZZ0000/000000"] * 8,
    "",
    None,
)
_REGIONS = ("ZZ001", "ZZ002", "ZZ003", "zz001", "", None)


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    changes = [_generate_change(rng, 10**9 + index) for index in range(150)]
    publications = [_generate_publication(rng) for _ in range(300)]
    records = [_generate_registry_record(rng) for _ in range(600)]
    return {
        "publications": [*publications, *rng.sample(publications, 30), {}],
        "registry": [*records, *rng.sample(records, 60), {}],
        "registry_lines": _generate_deliveries(rng),
        "publication_changes": changes + rng.sample(changes, 30),
        "sector_rules": [
            rule(9001, "odd/sector", 'say "hi", twice', "B60R", "21"),
            rule(9002, "odd/sector", None, "H01M"),
            rule(
                9003,
                "odd/sector",
                None,
                "H01M",
                "8/",
                skip_zeros=True,
                is_exclusion=True,
            ),
            rule(9004, "odd/sector", "", "H01M", "08/", skip_zeros=True),
            rule(9005, "Odd Sector", " Wind ", "F03D"),
            rule(9006, "Odd Sector", "WIND", "H02"),
            rule(9007, "Odd Sector", "***", "A.1B", "(1"),
            rule(9008, "", "1.0", "H04W", " 12"),
            rule(9009, "007", "two\nlines", "G06K15"),
            rule(9010, "barren", "never", "Y00Y"),
        ],
        "bloc_members": [
            {"bloc": "odd", "ctry_code": " US"},
            {"bloc": "odd", "ctry_code": "JP", "from_year": 1998, "to_year": 2011},
            {"bloc": "odd", "ctry_code": "JP", "from_year": 2002},
            {"bloc": "", "ctry_code": "DE", "from_year": 2015, "to_year": 1990},
        ],
        "inventor_regions": [
            {"reg_code": "ZZ001", "up_reg_code": "ZZ0", "ctry_code": "ZZ"},
            {"reg_code": "ZZ002", "ctry_code": "ZZ"},
            {"reg_code": "", "up_reg_code": "", "ctry_code": ""},
        ],
    }


def _generate_publication_number(rng: Random) -> str | None:
    year = rng.choice(_YEARS)
    serial = 90000 + rng.randrange(8)
    kind_suffix = rng.choice(["-A1", "-A2", "-A3", "-A3", "", "-B1"])
    is_short = year < 2010 and rng.random() < 0.5
    valid_number = (
        f"WO-{year % 100:02d}{serial}{kind_suffix}"
        if is_short
        else f"WO-{year}0{serial}{kind_suffix}"
    )
    return rng.choices(
        [HOT_NUMBER, valid_number, rng.choice(_MALFORMED_NUMBERS)], [33, 60, 7]
    )[0]


def _generate_patent_number(rng: Random) -> str | None:
    valid_number = f"WO{rng.choice(_YEARS)}0{90001 + rng.randrange(8)}"
    malformed_number = rng.choice(
        [
            None,
            "",
            "nan",
            valid_number.lower(),
            f" {valid_number}",
            'WO20119"00,01',
            "WO20110𝟗0001",
        ]
    )
    return rng.choices([HOT_PATENT, valid_number, malformed_number], [33, 57, 10])[0]


def _sample_nullable_list(rng: Random, pool: tuple | list) -> list | None:
    return None if rng.random() < 0.05 else rng.choices(pool, k=rng.randrange(4))


def _generate_publication_fields(rng: Random) -> dict:
    date = (
        rng.choice(_EDGE_CASE_DATES)
        if rng.random() < 0.25
        else rng.choice(_YEARS) * 10_000 + 229
    )
    authority = rng.choices(
        ["WO", "US", "EP", "JP", "wo", "WO ", "", None], [30, 3, 3, 3, 1, 1, 1, 1]
    )[0]
    array_fields = {
        "codes": _sample_nullable_list(rng, _CODES),
        "countries": _sample_nullable_list(rng, _COUNTRIES),
    }
    return {"date": date, "authority": authority, **array_fields}


def _generate_publication(rng: Random) -> dict:
    applicants = [
        {"name": name, "country_code": rng.choice(_COUNTRIES)} for name in _APPLICANTS
    ]
    row = make_publication(
        _generate_publication_number(rng),
        **_generate_publication_fields(rng),
        pct_number=rng.choice(_APPLICATIONS),
        publication_date=rng.choice([20130101, 20240229, 19700101, *_EDGE_CASE_DATES]),
        title=rng.choice(["Folding ladder", "FOLDING LADDER", "?!", "", None]),
        assignee_harmonized=_sample_nullable_list(rng, [*applicants, None]),
        priority_numbers=_sample_nullable_list(
            rng, [f"ZZ-{rng.randrange(400)}", "", None]
        ),
        cited_numbers=_sample_nullable_list(
            rng, [_generate_publication_number(rng) for _ in range(3)]
        ),
    )
    if row["ipc"] and rng.random() < 0.1:
        row["ipc"].append(None)
    return row


def _generate_registry_record(rng: Random) -> dict:
    return record(
        _generate_patent_number(rng),
        rng.choice(_COUNTRIES),
        rng.choice(_SHARES),
        inv_name=rng.choice(_NAMES),
        address=(
            rng.choice(_ADDRESSES)
            if rng.random() < 0.2
            else f"{rng.randrange(2000)} Long Road"
        ),
        intl_appln_nr=rng.choice(_APPLICATIONS),
        reg_code=rng.choice(_REGIONS),
        reg_share=rng.choice(_SHARES),
    )


def _generate_change(rng: Random, change_id: int) -> dict:
    change_type = rng.choice(["upsert", "upsert", "upsert", "delete", "DELETE"])
    hour = rng.choice([0, 119, 120, 500, 2160])
    delay = rng.choice([0, 168, 169, 9000])
    return change(
        change_id,
        hour,
        _generate_publication_number(rng) or "",
        change_type,
        delay,
        **_generate_publication_fields(rng),
    )


def _generate_deliveries(rng: Random) -> list[dict]:
    def generate_lines(delimiter: str, column_order: tuple[int, ...]) -> list[str]:
        rows = [
            (
                _generate_patent_number(rng),
                rng.choice(_COUNTRIES),
                rng.choice(_SHARES),
                '"a|""b"""',
            )
            for _ in range(60)
        ]
        return [
            delimiter.join(fields[index] or "" for index in column_order)
            for fields in rows
        ]

    header = "pct_nbr|ctry_code|inv_share"
    malformed_lines = [
        "",
        " ",
        header,
        HOT_PATENT,
        f'{HOT_PATENT}|"US|1',
        f'{HOT_PATENT}|"US" |1',
        f'"{HOT_PATENT}"|""|"1"||',
    ]
    return [
        *make_delivery(
            "odd a.txt", header, *generate_lines("|", (0, 1, 2)), *malformed_lines
        ),
        *make_delivery(
            "odd/b.txt",
            'note\t"inv_share"\tctry_code\tpct_nbr',
            *generate_lines("\t", (3, 2, 1, 0)),
            hour=2160,
        ),
        *make_delivery(
            "ODD A.txt",
            f"{header}|ctry_code",
            *generate_lines("|", (0, 1, 2, 3)),
            hour=2161,
        ),
        *make_delivery(
            "odd_lacking.txt",
            "pct_nbr|CTRY_CODE|inv_share",
            *generate_lines("|", (0, 1, 2)),
            "",
        ),
        *make_delivery(
            "odd_broken_header.txt", f'"{header}', *generate_lines("|", (0, 1, 2))
        ),
        *make_delivery("odd_headless.txt", "", header, *generate_lines("|", (0, 1, 2)))[
            1:
        ],
        *make_delivery("odd_header_only.txt", header),
    ]
