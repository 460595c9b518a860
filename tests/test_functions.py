"""Test column expressions with hand-computed cases and generated text.

The malformed numbers, codes and lines are synthetic.
"""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inventally.definitions import BIOTECH_RULES, ICT_TAXONOMY, CodeRule
from inventally.functions import codes, countries, delimited, numbers, text, values
from tests.building import frame


def assert_expression_results(spark, expression, cases, data_type="string"):
    """Assert that the expression maps each key of ``cases`` to its expected value."""
    input_df = frame(spark, f"value {data_type}", [(value,) for value in cases])
    results = [row[0] for row in input_df.select(expression(F.col("value"))).collect()]
    assert dict(zip(cases, results)) == cases


def test_patent_number(spark):
    cases = {
        "WO-9912345-A2": "WO1999012345",
        "WO-7800001-A1": "WO1978000001",
        "WO-0123456-A1": "WO2001023456",
        "WO-03012345-A1": "WO2003012345",
        "WO-1999012345-A1": "WO1999012345",
        "WO-2010123456": "WO2010123456",
        "WO-2010123456-B1": "WO2010123456B1",
        "WO-991234-A1": "WO19991234",
        "wo-9912345-a2": "wo99120345a2",
        "WO-99123-A1": None,
        "CA-2123456789-A1": None,
        "": None,
        None: None,
    }
    assert_expression_results(spark, numbers.patent_number, cases)


def test_biotech_rules(spark):
    included = [
        "C12N15/09",
        "C12Q",
        "A61K38/00",
        "A61K 35/12",
        "A61K35/79",
        "C07K 014/47",
        "G01N33/53",
        "G06F19/12",
    ]
    excluded = [
        "A61K35/80",
        "A61K35/11",
        "A61K035/12",
        "G01N33/56",
        "G06F19/19",
        "c12n15/09",
        " C12N",
        "A01H\x0b1/00",
    ]
    cases = (
        dict.fromkeys(included, True)
        | dict.fromkeys(excluded, False)
        | {"": False, None: None}
    )
    assert_expression_results(
        spark, lambda code: codes.matches_rules(code, BIOTECH_RULES), cases
    )


def test_classify_code_returns_first_matching_group(spark):
    examples = [
        "H04L29/06",
        "H04W72/04",
        "H04L9/32",
        "G08C17/02",
        "G06F9/46",
        "G06F12/08",
        "G06F17/30",
        "G06T7/00",
    ]
    examples += ["G06F3/01", "H04N5/225", "H01L21/02", "G01S13/00", "G06N3/08"]
    exclusions = {
        "H04W12/06": 3,
        "G11C8/20": 3,
        "G08G1/01": 4,
        "G08G1/0962": 9,
        "G08G1/0969": None,
    }
    shadowed = {"G06K15/00": 6, "H04M15/00": 9, "G06F16/00": 13}
    cases = (
        {code: group for group, code in enumerate(examples, 1)} | exclusions | shadowed
    )
    cases |= {"H04L 09/32": 1, "B60R21/00": None, None: None}
    assert_expression_results(
        spark, lambda code: codes.classify_code(code, ICT_TAXONOMY), cases
    )


def test_primary_category_returns_lowest_group(spark):
    cases = {
        ("H04W72/04", "H04L29/06"): 1,
        ("H04L9/32", None, "B60R21/00"): 3,
        (None,): None,
        (): None,
        None: None,
    }
    assert_expression_results(
        spark,
        lambda ipc_codes: codes.primary_category(ipc_codes, ICT_TAXONOMY),
        cases,
        "array<string>",
    )


def test_duplicate_codes_affect_matched_count_but_not_distinct_count(spark):
    def count_codes(ipc_codes):
        return F.array(
            codes.distinct_code_count(ipc_codes),
            codes.matched_code_count(ipc_codes, BIOTECH_RULES),
        )

    assert_expression_results(
        spark,
        count_codes,
        {("C12N", "C12N", None): [1, 2], ("C12N", "B60R"): [2, 1], None: [0, 0]},
        "array<string>",
    )


@pytest.mark.parametrize("skip_zeros", [False, True])
def test_stored_and_compiled_rules_are_equivalent(spark, skip_zeros):
    groups = ("", "8/1", "008/1", "80/", "0", "18/")
    code_variants = [
        (f"H01M{space}{group}",) for space in ("", " ", "\t ") for group in groups
    ]
    comparisons = [
        codes.matches_stored_rule(
            F.col("code"), F.lit("H01M"), F.lit(prefix), F.lit(skip_zeros)
        )
        == codes.matches_rules("code", [CodeRule("H01M", (prefix,), skip_zeros)])
        for prefix in ("", "8", "8/", "08", "0", " 8", ".")
    ]
    assert all(
        all(row)
        for row in frame(spark, "code string", code_variants)
        .select(*comparisons)
        .collect()
    )


def test_parse_share(spark):
    valid = {
        "0.5": 0.5,
        ".5": 0.5,
        "1.": 1.0,
        "+0.25": 0.25,
        "2.5E-1": 0.25,
        " 1\t": 1.0,
        "0": 0.0,
        "-0.5": -0.5,
    }
    invalid = [
        "",
        "bad",
        "0,5",
        "1d",
        "1f",
        "1/3",
        "50%",
        "NaN",
        "inf",
        "1e999",
        "0x1p3",
        "١",
        "1\u00a0",
        ".",
        None,
    ]
    assert_expression_results(spark, values.parse_share, valid | dict.fromkeys(invalid))


def test_is_positive_rejects_zero_negative_nan_and_null(spark):
    assert_expression_results(
        spark,
        values.is_positive,
        {1.5: True, 0.0: False, -1.0: False, float("nan"): False, None: False},
        "double",
    )


def test_year_extraction(spark):
    def extract_years(value):
        return F.array(values.filing_year(value), values.unchecked_year(value))

    cases = {
        20109999: [2010, 2010],
        0: [None, 0],
        999: [None, 999],
        -20100315: [None, -201],
        None: [None, None],
    }
    assert_expression_results(spark, extract_years, cases, "bigint")
    assert_expression_results(
        spark, extract_years, {"2010-03-15": [2010, 2010], "soon": [None, None]}
    )


def test_calendar_date(spark):
    invalid_dates = dict.fromkeys(
        [
            20230229,
            19000229,
            20101301,
            20100100,
            20109999,
            201004,
            0,
            -20100315,
            2**62,
            None,
        ]
    )
    assert_expression_results(
        spark,
        values.calendar_date,
        {20240229: date(2024, 2, 29), 19991231: date(1999, 12, 31)} | invalid_dates,
        "bigint",
    )


def test_slugify(spark):
    cases = {
        "3": "3",
        "1.0": "1_0",
        "Café / B__c": "café_b_c",
        "A-B": "a_b",
        "風 力": "風_力",
        "***": "category",
    }
    assert_expression_results(spark, text.slugify, cases)


def test_text_normalization_and_tokenization(spark):
    assert_expression_results(
        spark,
        text.fold_case,
        dict.fromkeys(["Straße", "STRASSE", "STRAẞE"], "strasse") | {"Işık": "işik"},
    )
    assert_expression_results(
        spark,
        text.plain_letters,
        dict.fromkeys(["Märta", "MA\u0308RTA", "Marta"], "marta") | {None: None},
    )
    assert_expression_results(
        spark, text.words, {"Großes Rad-2!": ["grosses", "rad", "2"], "?": [], None: []}
    )


def test_folder_names_are_safe_and_distinct(spark):
    labels = ["a_b", "A-B", "a b", "../a", "", "é" * 300, "é" * 301, "é" * 120]
    names_df = frame(spark, "label string", [(label,) for label in labels]).select(
        text.folder_name("label")
    )
    names = [row[0] for row in names_df.collect()]
    assert (
        names[0] == "a_b" and names[-1] == labels[-1] and len(set(names)) == len(labels)
    )
    assert all("/" not in name and len(name.encode()) < 255 for name in names)


def test_bloc_lookup_requires_exact_country_code(spark):
    cases = {
        "GB": "UK",
        "UK": "UK",
        "SK": "EU27",
        "US": "US",
        "us": "Rest of World",
        "CH": "Rest of World",
    }
    assert_expression_results(spark, countries.bloc_of, cases)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab |\t"', max_size=4), min_size=1, max_size=4).map(tuple),
        min_size=20,
        max_size=40,
    )
)
def test_quoted_fields_round_trip(spark, records):
    def quote_field(field):
        return (
            '"' + field.replace('"', '""') + '"'
            if "|" in field or field.startswith('"')
            else field
        )

    cases = {
        "|".join(map(quote_field, fields)): [field or None for field in fields]
        for fields in records
    }
    assert_expression_results(
        spark,
        lambda line: F.transform(delimited.split_fields(line, "|"), delimited.unquote),
        cases,
    )


def test_split_fields_distinguishes_malformed_quoting_from_literal_quotes(spark):
    long_line = '"' + 'x""' * 50_000 + '"|b'
    cases = {
        'a|"b': False,
        '"a"b|c': False,
        '"a" |c': False,
        'a"b|c"': True,
        ' "a|b': True,
        long_line: True,
    }
    assert_expression_results(
        spark, lambda line: delimited.split_fields(line, "|").isNotNull(), cases
    )
