"""End-to-end tests from input files to the correlation matrix, on a dataset small enough to verify by hand."""

from pathlib import Path
from shutil import copytree

import pytest

from landfall.cli import main
from landfall.operators.quality import DuplicateKeyError
from landfall.plans.cleaning.inputs import Inputs
from landfall.plans.diversity.correlations import analyse_lake
from landfall.plans.diversity.profiles import (
    FEATURES,
    build_analysis_table,
    profile_cities,
    profile_ports,
)
from landfall.plans.loading.deliveries import ingest_sas_files
from landfall.plans.loading.load import (
    build_lake,
    load_airports,
    load_cities,
    load_travellers,
    run_load,
)
from landfall.plans.quality.lake_checks import check_cardinalities, check_lake
from landfall.plans.quality.links import find_foreign_links
from landfall.settings import Settings
from landfall.sources.deliveries import monthly_file_names
from landfall.sources.lake import Lake
from landfall.statements import load_statement
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    run_reference_statement,
    collect_rows,
)
from tests.datasets import SAS_COLUMNS, create_raw_df, write_raw_tables
from tests.sas_writer import build_sas_file

# Synthetic input data. Each of the last five records is rejected for a different reason.
ARRIVALS = [
    (1, 2016, 1, "AAA", 101, 30, 1, "M"),
    (2, 2016, 1, "AAA", 101, 40, 1, "F"),
    (3, 2016, 1, "AAA", 102, 50, 1, None),
    (4, 2016, 1, "AAA", 103, 60, 1, "M"),
    (5, 2016, 1, "BBB", 101, 25, 1, "F"),
    (6, 2016, 1, "CCC", 102, 45, 1, "M"),
    (1, 2016, 2, "BBB", 102, 35, 1, "M"),
    (7, 2016, 2, "ZZZ", 101, 33, 1, "F"),
    (8, 2016, 2, "AAA", 999, 41, 1, "M"),
    (9, 2016, 2, "AAA", None, 42, 1, "F"),
    (10, 2016, 2, "BBB", 101, None, 1, "M"),
    (11, 2016, 2, "AAA", 101, 20, 2, "F"),
    (12, 2016, 2, "AAA", 101, 21, None, "F"),
]
CITIES_CSV_TEXT = """\
City;State Code;Median Age;Male Population;Female Population;Total Population;Foreign-born;Race;Count
Alpha;CA;35.5;490;510;1000;200;R1;600
Alpha;CA;35.5;490;510;1000;200;R2;300
Alpha;CA;35.5;490;510;1000;200;R3;100
Beta;NY;40.0;480;520;1000;150;R1;500
Beta;NY;40.0;480;520;1000;150;R2;500
Alpha;TX;30.0;400;400;800;50;R1;800
Delta;FL;60.0;;300;600;20;R1;600
"""
AIRPORTS_CSV_TEXT = """\
iata_code,iso_region,municipality
AAA,US-CA,Alpha
BBB,US-NY,Beta
CCC,US-TX,Alpha
DDD,US-FL,Delta
EEE,US-U-A,Gamma
GGG,ES-CA,Alpha
,US-CA,Alpha
FFF,US-CA,
"""


def _write_delivery(directory: Path, months=range(1, 13)) -> str:
    directory.mkdir(parents=True)
    for month in months:
        records = [record for record in ARRIVALS if record[2] == month]
        (directory / monthly_file_names(2016)[month - 1]).write_bytes(
            build_sas_file(SAS_COLUMNS, records)
        )
    return str(directory)


@pytest.fixture(scope="module")
def delivered(tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("deliveries") / "in put"
    _write_delivery(root)
    _write_delivery(root / "resent", months=[1, *range(3, 12)])
    (root / "us-cities-demographics.csv").write_text(CITIES_CSV_TEXT)
    (root / "airport-codes_csv.csv").write_text(AIRPORTS_CSV_TEXT)
    return str(root)


@pytest.fixture(scope="module")
def loaded(spark, delivered, tmp_path_factory) -> Settings:
    settings = Settings(delivered, str(tmp_path_factory.mktemp("lake")))
    run_load(spark, settings)
    return settings


def _row_counts(lake: Lake) -> list[int]:
    return [df.count() for df in lake.read().values()]


def test_quality_checks_on_loaded_lake(spark, loaded):
    lake = Lake(spark, loaded.output_root)
    report_df = check_lake(lake.read())
    assert _row_counts(lake) == [8, 6, 6]
    assert_rows(
        report_df.filter("n_valid < n_rows").select("column_name", "n_valid"),
        [("gender", 7)],
    )
    assert_rows(
        report_df.dropna().select("column_name", "n_distinct", "n_duplicates"),
        [("port", 4, 4), ("cicid", 7, 1), ("iata_code", 6, 0), ("city", 2, 4)],
    )
    assert_rows(
        check_cardinalities(lake.read()).select("gap", "as_expected"),
        [(-2, True), (-2, False)],
    )


def test_port_and_city_profiles_on_loaded_lake(spark, loaded):
    tables = Lake(spark, loaded.output_root).read()
    assert_rows(
        profile_ports(tables["immigrants"]),
        [
            ("AAA", 4, 0.375, 40),
            ("BBB", 2, 0.5, 25),
            ("CCC", 1, 1.0, 45),
            ("ZZZ", 1, 1.0, 33),
        ],
    )
    assert_rows(
        profile_cities(tables["cities"]),
        [("Alpha", "CA", 0.46, 35.5)] * 3
        + [("Beta", "NY", 0.5, 40)] * 2
        + [("Alpha", "TX", 1, 30)],
    )
    assert [
        build_analysis_table(tables, per_city).count() for per_city in (False, True)
    ] == [6, 3]


@pytest.mark.parametrize("one_row_per_city, r", [(False, -0.740151), (True, -0.797772)])
def test_correlation_matrix_on_loaded_lake(spark, loaded, one_row_per_city, r):
    matrix = {
        row[:2]: row[2]
        for row in collect_rows(analyse_lake(spark, loaded, one_row_per_city))
    }
    assert len(matrix) == 25
    assert all(
        matrix[x, y] == matrix[y, x] and abs(matrix[x, y]) <= 1 for x, y in matrix
    )
    assert matrix["race_diversity", "total_immigrants"] == pytest.approx(r, abs=1e-6)


def test_individual_loaders_match_full_load(spark, lake, loaded, invalid_origins):
    load_travellers(lake, loaded.input_root, 2016, invalid_origins)
    load_cities(lake, loaded.input_root)
    load_airports(lake, loaded.input_root)
    for name, expected_df in Lake(spark, loaded.output_root).read().items():
        assert_rows(lake.tables[name].read(), collect_rows(expected_df))


def test_missing_month_raises_before_writing(lake, delivered, invalid_origins):
    with pytest.raises(FileNotFoundError, match="i94_feb16_sub.sas7bdat"):
        load_travellers(lake, f"{delivered}/resent", 2016, invalid_origins)
    assert not lake.immigrants.exists()


def test_repeated_load_appends_and_reload_overwrites(spark, lake, delivered, caplog):
    settings = Settings(delivered, lake.root)
    for reload, expected_counts in [
        (False, [8, 6, 6]),
        (False, [16, 12, 12]),
        (True, [8, 6, 6]),
    ]:
        run_load(spark, settings, reload)
        assert _row_counts(lake) == expected_counts
    assert (
        "resent, which lacks i94_feb16_sub.sas7bdat, i94_dec16_sub.sas7bdat"
        in caplog.text
    )


def test_reload_matches_initial_load_including_misdated_records(
    spark, lake, delivered, tmp_path
):
    input_dir = Path(copytree(delivered, tmp_path / "in"))

    def write_monthly_files(file_year: int, *records: tuple) -> Settings:
        for name in monthly_file_names(file_year):
            file_records = [
                (*record, *ARRIVALS[0][2:]) for record in records if "jan" in name
            ]
            (input_dir / name).write_bytes(build_sas_file(SAS_COLUMNS, file_records))
        return Settings(str(input_dir), lake.root, file_year)

    records_2015 = [(1, 2015), (2, 2016), (3, None)]
    run_load(spark, write_monthly_files(2015, *records_2015))
    run_load(
        spark, write_monthly_files(2016, (1, 2015), (4, 2016), (5, 2014), (6, None))
    )
    records_2016 = [(1, 2015), (6, None), (6, None), (7, 2016)]
    for _ in range(2):
        run_load(spark, write_monthly_files(2016, *records_2016), reload=True)
        assert_rows(
            lake.immigrants.read().select("cicid", "year"), records_2015 + records_2016
        )


def test_load_ignores_large_corrupt_files_that_are_out_of_scope(spark, tmp_path):
    names = monthly_file_names(2016)
    content = build_sas_file(SAS_COLUMNS, ARRIVALS[:1])
    files = [{"file_path": f"whole/{name}", "content": content} for name in names]
    # Synthetic corrupt files: one in an incomplete directory and one for a different year.
    for path in (f"partial/{names[0]}", "whole/i94_jan17_sub.sas7bdat"):
        files.append({"file_path": path, "content": b"junk" * 800_000})
    report_df = build_lake(spark, write_raw_tables(tmp_path, sas_files=files))
    assert report_df.filter("table_name = 'immigrants'").first().n_rows == 12


def test_load_preserves_newline_in_quoted_csv_field(lake, tmp_path):
    (tmp_path / "airport-codes_csv.csv").write_text(
        AIRPORTS_CSV_TEXT + 'HHH,US-CA,"Two\nlines"\n'
    )
    load_airports(lake, str(tmp_path))
    assert_rows(
        lake.airports.read().filter("iata_code > 'GGG'"), [("HHH", "CA", "Two\nlines")]
    )


def test_detects_foreign_airports_by_country_with_region_fallback(spark, loaded):
    tables = Lake(spark, loaded.output_root).read()
    rows = [
        ("AAA", "US", "us-NY"),
        ("BBB", "MX", "US-NY"),
        ("CCC", None, "ES-NY"),
        ("ZZZ", "", "US-NY"),
    ]
    columns = ["iata_code", "iso_country", "iso_region"]
    airports_df = create_raw_df(
        spark,
        "airports",
        [dict(zip(columns, row), municipality="Beta") for row in rows],
    )
    links_df = find_foreign_links(tables["immigrants"], airports_df, tables["cities"])
    assert_rows(
        links_df, [("BBB", "MX", "Beta", "NY", 2, 2), ("CCC", "ES", "Beta", "NY", 1, 2)]
    )


def test_reload_from_incomplete_input_preserves_existing_data(spark, loaded):
    with pytest.raises(ValueError, match="nothing to replace"):
        run_load(
            spark,
            Settings(f"{loaded.input_root}/resent", loaded.output_root),
            reload=True,
        )
    assert _row_counts(Lake(spark, loaded.output_root)) == [8, 6, 6]


def test_report_from_raw_files_matches_report_from_decoded_rows(
    spark, data_dir, tmp_path
):
    paths = {
        path
        for (path,) in collect_rows(
            Inputs(spark, data_dir).raw("sas_files").select("file_path")
        )
    }
    yearly_file_sets = (
        {f"{path.rpartition('/')[0]}/{name}" for name in monthly_file_names(2016)}
        for path in paths
    )
    selected_paths = set().union(
        *(file_set for file_set in yearly_file_sets if file_set <= paths)
    )
    records = ingest_sas_files(spark, data_dir).toArrow().to_pylist()
    cities_pdf = run_reference_statement("city_csv_rows", data_dir)
    decoded_dir = write_raw_tables(
        tmp_path,
        arrivals=[
            record for record in records if record["file_path"] in selected_paths
        ],
        cities=cities_pdf.rename(
            columns={"state": "state_code", "count": "race_count"}
        ).to_dict("records"),
        airports=run_reference_statement("airport_csv_rows", data_dir).to_dict(
            "records"
        ),
    )
    report_sql = f"""SELECT * EXCLUDE (has_duplicates) FROM ({load_statement("lake_completeness_report")})
                 NATURAL LEFT JOIN ({load_statement("lake_uniqueness_report")})"""
    assert_matches_sql(build_lake(spark, data_dir), report_sql, decoded_dir)


def test_cli_load_analyse_and_check_end_to_end(spark, delivered, tmp_path, capsys):
    settings_path = tmp_path / "landfall.ini"
    settings_path.write_text(
        f"[lake]\ninput_root = {delivered}\noutput_root = {tmp_path}/lake\n"
    )
    common_args = ["--settings", str(settings_path)]

    main(["load", *common_args])
    assert "n_duplicates" in capsys.readouterr().out
    main(["analyse", *common_args, "--output", f"{tmp_path}/matrix"])
    matrix_df = spark.read.parquet(f"{tmp_path}/matrix")
    assert (
        [row.feature for row in matrix_df.collect()]
        == matrix_df.columns[1:]
        == FEATURES
    )
    assert matrix_df.first().total_immigrants == pytest.approx(-0.740151, abs=1e-6)
    main(["check", *common_args, "--require-unique", "immigrants", "month", "cicid"])
    with pytest.raises(DuplicateKeyError):
        main(["check", *common_args, "--require-unique", "immigrants", "cicid"])
