"""Individual steps of the main job and the report, exposed as queries for inspecting intermediate results."""

from __future__ import annotations

from importlib.resources import as_file, files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inventally.definitions import BIOTECH_RULES, ICT_TAXONOMY
from inventally.functions import codes, numbers, text, values
from inventally.joins import materialize_with_size
from inventally.operators import (
    counting,
    diagnostics,
    keys,
    linkage,
    registry,
    reporting,
    sectors,
)
from inventally.operators.deliveries import delivered_rows, parse_lines
from inventally.operators.sectors import ALL, BIOTECH, ICT, IPC_CODES, BUILT_IN_SECTORS
from inventally.queries.inputs import Inputs
from inventally.schemas import EXTRACT_COLUMNS, REGISTRY_COLUMNS
from inventally.sources import files as sinks
from inventally.sources.registry_text import export_registry, scan_registry
from inventally.sources.scratch import materialize, create_scratch_path
from inventally.sources.sql_files import run_sql_extract

_NORMALIZATION_STEPS = (
    numbers.expand_century,
    numbers.strip_hyphens,
    numbers.strip_kind_code,
    numbers.pad_serial,
)


# Reading and writing


def publication_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all publications with their IPC codes and inventor countries as delimited strings."""
    return Inputs(spark, data_dir).publications.select(
        *EXTRACT_COLUMNS,
        "country_code",
        F.concat_ws(";", IPC_CODES).alias("ipc_codes"),
        F.concat_ws(";", "inventor_harmonized.country_code").alias(
            "inventor_countries"
        ),
    )


def clean_energy_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the example clean energy SQL file and return its extract."""
    with as_file(files("inventally") / "examples" / "clean_energy.sql") as sql_path:
        return run_sql_extract(
            Inputs(spark, data_dir).publications, str(sql_path), "energy_class"
        )


def registry_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the registry as pipe-delimited text and read back its three required columns by name."""
    path = create_scratch_path(spark, "registry-text")
    has_line_breaks = export_registry(Inputs(spark, data_dir).registry, path, "|")
    return scan_registry(spark, path, "|", multi_line=has_line_breaks)


def registry_with_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw registry with all delivered rows, without replacing existing records."""
    inputs = Inputs(spark, data_dir)
    return registry.union_registry_parts(
        inputs.registry, delivered_rows(parse_lines(inputs.registry_lines))
    )


def saved_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all international publications to Parquet and read them back."""
    extract = sectors.international_extract(Inputs(spark, data_dir).publications)
    return sinks.stage_parquet(extract, create_scratch_path(spark, "extract"))


def saved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keys of all international publications to CSV and read them back."""
    keys_df = keys.build_keys(
        sectors.international_extract(Inputs(spark, data_dir).publications)
    )
    return sinks.sink_csv(keys_df, create_scratch_path(spark, "keys"))


def saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the counts of all international patents to CSV and read them back by header name."""
    path = create_scratch_path(spark, "counts")
    sinks.sink_csv(Inputs(spark, data_dir).counts(ALL), path)
    return sinks.scan_counts_csv(spark, path)


def saved_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ICT group counts to CSV partitioned by category slug and read them back."""
    counts = ict_group_counts(spark, data_dir).withColumnRenamed(
        "ict_category", "category"
    )
    return sinks.sink_by_category(counts, create_scratch_path(spark, "categories"))


# Filtering and classifying publications


def international_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publications whose authority is WO."""
    return sectors.filter_authority(Inputs(spark, data_dir).publications).select(
        *EXTRACT_COLUMNS, "pct_number"
    )


def biotech_coded_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publications from any authority that have a biotechnology IPC code."""
    biotech_df = sectors.filter_any_code(
        Inputs(spark, data_dir).publications, BIOTECH_RULES
    )
    return biotech_df.select(*EXTRACT_COLUMNS, "country_code")


def publication_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per publication and distinct inventor country."""
    exploded_df = sectors.explode_inventor_countries(
        Inputs(spark, data_dir).publications
    )
    return exploded_df.select("publication_number", "inventor_country")


def distinct_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct IPC codes of each publication."""
    return _select_publication_columns(
        spark, data_dir, total_ipc_count=codes.distinct_code_count(IPC_CODES)
    )


def biotech_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the biotechnology IPC codes of each publication, including duplicates."""
    return _select_publication_columns(
        spark,
        data_dir,
        matched_ipc_count=codes.matched_code_count(IPC_CODES, BIOTECH_RULES),
    )


def classified_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each publication's IPC codes and add each code's ICT group, if any."""
    codes_df = Inputs(spark, data_dir).publications.select(
        "publication_number", F.explode(IPC_CODES).alias("code")
    )
    return codes_df.withColumn("ict_group", codes.classify_code("code", ICT_TAXONOMY))


def publication_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publication's primary ICT group, or null if it has none."""
    return sectors.with_category(Inputs(spark, data_dir).publications).select(
        "publication_number", "ict_category"
    )


def classified_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publications from any authority that have an ICT group."""
    return sectors.filter_classified(
        publication_categories(spark, data_dir), "ict_category"
    )


# Normalizing publication numbers into join keys


def numbers_with_century(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publication numbers after normalization step 1, which expands two-digit years."""
    return _apply_normalization_steps(spark, data_dir, n_edits=1)


def numbers_without_hyphens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publication numbers after normalization step 2, which removes hyphens."""
    return _apply_normalization_steps(spark, data_dir, n_edits=2)


def numbers_without_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publication numbers after normalization step 3, which strips the kind code."""
    return _apply_normalization_steps(spark, data_dir, n_edits=3)


def numbers_with_full_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publication numbers after the final normalization step, which pads short serials."""
    return _apply_normalization_steps(spark, data_dir, n_edits=4)


def key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ICT publications eligible as keys: those with a valid number and a filing date."""
    return keys.filter_valid_keys(
        keys.with_patent_number(
            sectors.ict_extract(Inputs(spark, data_dir).publications)
        )
    )


def earliest_filed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ICT keys by earliest filing date instead of smallest publication number."""
    return keys.dedup_keys(
        key_candidates(spark, data_dir),
        ["filing_date", "publication_number", "ict_category"],
    )


def clean_energy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keys for the sector defined by the example SQL file."""
    return keys.build_keys(clean_energy_extract(spark, data_dir), ["energy_class"])


def filing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publication's filing date and the year derived from it."""
    return keys.with_filing_year(
        Inputs(spark, data_dir).publications.select(*EXTRACT_COLUMNS)
    )


def applicant_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct applicant name and the slug it would get as an output category."""
    names = Inputs(spark, data_dir).publications.select(
        F.explode("assignee_harmonized.name").alias("name")
    )
    return names.dropna().distinct().withColumn("slug", text.slugify("name"))


# Linking and counting


def complete_registry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry rows that have a patent number and a country, leaving shares unparsed."""
    return registry.filter_registry_nulls(Inputs(spark, data_dir).registry).select(
        *REGISTRY_COLUMNS
    )


def share_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw share in the registry with its row count and parsed value."""
    share_counts = (
        Inputs(spark, data_dir)
        .registry.groupBy("inv_share")
        .agg(F.count("*").alias("n_rows"))
    )
    return share_counts.withColumn("share", values.parse_share("inv_share"))


def positive_share_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records with a positive share."""
    return counting.filter_positive_shares(Inputs(spark, data_dir).records())


def biotech_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records of biotechnology patents."""
    inputs = Inputs(spark, data_dir)
    return linkage.semi_join_registry(inputs.records(), inputs.keys(BIOTECH))


def ict_linked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cleaned records to the ICT keys, adding each patent's filing date and group."""
    keys_df, records = _load_keys_and_records(spark, data_dir, ICT)
    return linkage.link_inventors(records, keys_df)


def ict_dated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked ICT records with a valid filing year."""
    return counting.filter_valid_year(ict_linked_records(spark, data_dir))


def ict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fractional ICT counts by country and year in a single plan, without materialization."""
    return Inputs(spark, data_dir).counts(ICT)


def ict_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fractional ICT counts by group, country and year in a single plan, without materialization."""
    return counting.compute_fractional_counts_by_category(
        Inputs(spark, data_dir).stakes(ICT), "ict_category"
    )


def sorted_biotech_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fractional biotechnology counts sorted by year ascending, then count descending."""
    return counting.sort_counts(Inputs(spark, data_dir).counts(BIOTECH))


def sector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts for all built-in sectors with one scan of each input and one join."""
    return Inputs(spark, data_dir).counts_by_sector(*BUILT_IN_SECTORS)


# Reporting and diagnostics


def counts_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ICT counts for filing years 1985 to 2023."""
    return reporting.filter_year_window(ict_counts(spark, data_dir), 1985, 2023)


def counts_of_selected_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ICT counts for CN, US, JP and UK."""
    return reporting.filter_countries(
        ict_counts(spark, data_dir), reporting.SELECTED_COUNTRIES
    )


def leading_country_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the ICT counts to one row per year and one column for each of five major filing countries."""
    return reporting.pivot_year_country(
        ict_counts(spark, data_dir), ["CN", "DE", "JP", "KR", "US"]
    )


def yearly_bloc_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the ICT counts by year for each named bloc."""
    return (
        ict_counts(spark, data_dir)
        .groupBy("filing_year")
        .agg(*reporting.bloc_total_aggs())
    )


def yearly_rest_of_world(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the ICT counts by year for countries outside all named blocs."""
    return (
        ict_counts(spark, data_dir)
        .groupBy("filing_year")
        .agg(reporting.rest_of_world())
    )


def world_bloc_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bloc's yearly patent count across all technologies, from 1980 onward."""
    return reporting.bloc_series(Inputs(spark, data_dir).counts(ALL))


def world_bloc_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bloc's yearly share of patents across all technologies, from 1980 onward."""
    return reporting.bloc_shares(world_bloc_series(spark, data_dir))


def ict_year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last year with ICT counts."""
    return reporting.get_year_bounds(ict_counts(spark, data_dir))


def ict_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each country's ICT counts over all years and since 2010."""
    return reporting.compute_country_totals(ict_counts(spark, data_dir))


def ict_country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by ICT patent count."""
    return reporting.rank_countries(ict_country_totals(spark, data_dir))


def ict_match_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each ICT patent has a match in the registry."""
    flagged_df = diagnostics.flag_matched(*_load_keys_and_records(spark, data_dir, ICT))
    return flagged_df.select("pct_nbr", "filing_date", "matched")


def ict_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ICT patent joined to its inventor records, or flagged as unmatched."""
    keys_df, records = _load_keys_and_records(spark, data_dir, ICT)
    staged_keys, n_bytes = materialize_with_size(keys_df, "keys")
    return diagnostics.match_audit(
        staged_keys,
        materialize(linkage.link_inventors(records, staged_keys, n_bytes), "linked"),
    )


def last_decade_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched biotechnology patents in the latest ten filing years."""
    return diagnostics.get_latest_years(
        diagnostics.match_coverage(*_load_keys_and_records(spark, data_dir, BIOTECH)),
        10,
    )


def _select_publication_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return (
        Inputs(spark, data_dir)
        .publications.withColumns(columns)
        .select("publication_number", *columns)
    )


def _apply_normalization_steps(
    spark: SparkSession, data_dir: str, n_edits: int
) -> DataFrame:
    number = F.col("publication_number")
    for step in _NORMALIZATION_STEPS[:n_edits]:
        number = step(number)
    return _select_publication_columns(spark, data_dir, edited=number)


def _load_keys_and_records(
    spark: SparkSession, data_dir: str, sector: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.keys(sector).drop("sector"), inputs.records()
