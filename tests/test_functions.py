"""Tests for column functions, using hand-picked cases and fuzzed text checked against plain Python."""

import csv
import math
import random
import re
import unicodedata
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import lower

from epizone.functions import cells, file_names, names, numbers, prose
from epizone.functions.cells import BOM


def generate_random_texts(fragments, n_texts=2000, longest=9):
    rng = random.Random(1)
    return [
        fragments[0][:0].join(rng.choices(fragments, k=rng.randrange(longest)))
        for _ in range(n_texts)
    ]


@pytest.fixture
def check(evaluate):
    def assert_cases(function, cases, data_type="string"):
        assert dict(zip(cases, evaluate(function, cases, data_type))) == cases

    return assert_cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_cast_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_zone_is_trimmed_and_otherwise_unchanged(check):
    check(
        cells.as_zone,
        {
            f"{BOM} Aba  Nord\r": "Aba  Nord",
            "na": "na",
            " NA": None,
            "\t": None,
            None: None,
        },
    )


def test_detects_header_rows_by_first_cell(check):
    check(
        cells.is_header,
        {
            f"{BOM}Nom ": True,
            "PROVINCE": True,
            "nom_zone": False,
            "": False,
            None: False,
        },
    )


def test_parses_only_iso_and_day_first_dates(check, either_cast_mode):
    valid = dict.fromkeys(
        ["03/02/2024", "2024-02-03]", "['2024 -02-03']", '"03/02/2024"\r'],
        date(2024, 2, 3),
    )
    invalid = [
        "31/02/2024",
        "2023-02-29",
        "2024-2-3",
        "2024-02",
        "2024-02-03T10",
        "0000-01-01",
        "٢٠٢٤-02-03",
        None,
    ]
    check(cells.as_date, valid | dict.fromkeys(invalid))


def test_parses_only_finite_decimal_numbers(check, either_cast_mode):
    valid = {
        "0": 0.0,
        "007": 7.0,
        " 3.": 3.0,
        "-.5": -0.5,
        "+2e-3": 0.002,
        "12345678901234567890": 12345678901234567e3,
    }
    invalid = [
        "ND",
        "n/d",
        "NaN",
        "Infinity",
        "1e400",
        "4-",
        "3d",
        "1,5",
        "1 000",
        ".",
        "e5",
        "",
        None,
    ]
    check(cells.as_number, valid | dict.fromkeys(invalid))


def test_counts_are_truncated_toward_zero(check, either_cast_mode):
    cases = {2.9: 2, -2.9: -2, None: 0, 2.0**63: 0, -(2.0**63): -(2**63), 1e300: 0}
    check(numbers.whole_count, cases, "double")


def test_percentages_round_half_up(evaluate):
    pairs = [
        [1, 16],
        [1, 2000],
        [1, 2001],
        [7, 7],
        [2**63 - 1, 1],
        [2**62, 2**63 - 1],
        [10**15 - 1, 2 * 10**18],
    ]
    expected = [
        Decimal(math.floor(Fraction(1000 * part, total) + Fraction(1, 2))) / 10
        for part, total in pairs
    ]
    actual = evaluate(
        lambda pair: numbers.rounded_percent(pair[0], pair[1]),
        [*pairs, [1, 0]],
        "array<bigint>",
    )
    assert actual == [*expected, None]


def test_stem_and_metric_match_python_split(evaluate):
    paths = generate_random_texts(["a", "b", "_", "__", ".", "/", ".csv", "\n"])
    paths += [f"sitrep__{path}é.csv" for path in paths] + [
        "sitrep__.csv",
        "sitrep___.csv",
    ]
    stems = [path.rpartition("/")[2].rsplit(".", 1)[0] for path in paths]
    assert evaluate(file_names.stem, paths) == stems
    assert evaluate(file_names.named_metric, paths) == [
        [*stem.split("__"), None][1] for stem in stems
    ]


def test_globs_support_only_star_wildcard(check):
    cases = {
        "d/sitrep_a.csv": True,
        "sitrep.csv": True,
        "sitrep/a.csv": False,
        "sitrepXcsv": False,
        "a+.txt": True,
    }
    check(
        lambda path: file_names.matches_any_glob(path, ["sitrep*.csv", "a+.txt"]), cases
    )


def test_ascii_folding_matches_nfkd_decomposition(evaluate):
    texts = generate_random_texts(
        [
            *"aZ éÉœß-'2\t",
            "e\N{COMBINING ACUTE ACCENT}",
            *"ﬁ½™Ａ北İ",
            "\N{NO-BREAK SPACE}",
            BOM,
        ]
    )
    decomposed = (unicodedata.normalize("NFKD", text) for text in texts)
    expected = [
        "".join(filter(str.isascii, text)).strip().title() for text in decomposed
    ]
    assert evaluate(names.fold, [*texts, None]) == [*expected, None]


def test_removes_zone_title_at_any_position(check):
    cases = {
        "Zone de Santé nord-équateur": "Nord-Equateur",
        "aba ZONE DE SANTE\t sud": "Aba Sud",
        None: None,
    }
    check(names.clean_zone_name, cases)


def test_header_cleaning_matches_between_python_and_spark(evaluate):
    headers = [f"{BOM} Cas_Confirmes", "JOUR", "Décès", "Taux (%) -- 7j", "__", ""]
    expected = ["confirmed_cases", "date", "d_c_s", "taux_7j", "", ""]
    assert [
        names.safe_header(names.english_header(header)) for header in headers
    ] == expected
    assert evaluate(names.clean_header_cell, headers) == expected


def test_count_extraction_matches_python_backward_scan(evaluate):
    def extract_expected_count(text):
        for match in re.finditer("deaths", text.lower()):
            prefix = text[: match.start()]
            numeric_suffix = prefix[len(prefix.rstrip("0123456789, \t\r\n")) :]
            if numeric_suffix[-1:].isspace() and (
                digits := re.sub(r"\D", "", numeric_suffix)
            ):
                return int(digits) if int(digits) < 2**63 else None
        return None

    texts = generate_random_texts(
        ["1", "00", "9" * 10, ",", " ", "\n", "x", "deaths", " DEATHS"], longest=12
    )
    assert evaluate(lambda text: prose.extract_count_before(text, "deaths"), texts) == [
        extract_expected_count(text) for text in texts
    ]


def test_extracts_count_after_very_long_number_sequence(evaluate):
    assert evaluate(
        lambda text: prose.extract_count_before(text, "deaths"),
        ["1, " * 500_000 + "x 12 deaths"],
    ) == [12]


def test_terms_match_as_plain_substrings(evaluate):
    texts = ["Cross-border fears in GOMA and goma", "calm"]
    assert evaluate(
        lambda text: prose.find_terms(lower(text), prose.BORDER_TERMS), texts
    ) == [["border", "goma"], []]
