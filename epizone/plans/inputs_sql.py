"""DuckDB SQL for the cell-parsing expressions and base relations shared by most jobs.

All ``_sql`` modules assume the default settings and that each input table is registered as a view of the same name.
"""

from collections.abc import Iterable

from epizone.columns import METRICS

WHITESPACE_CHARS = "' ' || chr(9) || chr(13) || chr(10) || chr(65279)"
IN_WINDOW = "date BETWEEN DATE '2026-05-14' AND DATE '2026-05-29'"


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def trim_cell(cell: str) -> str:
    """Return SQL that trims whitespace and byte order marks from a cell."""
    return f"trim({cell}, {WHITESPACE_CHARS})"


def unwrap_cell(cell: str) -> str:
    """Return SQL that trims whitespace, byte order marks, brackets and quotes from a cell."""
    return f"""trim({cell}, {WHITESPACE_CHARS} || '[]''"')"""


def is_header(cell: str) -> str:
    """Return a SQL predicate that is true if the cell is the first field of a header row."""
    header_names = (
        "'nom', 'zone', 'zone_sante', 'zone_de_sante', 'health_zone', 'province'"
    )
    return f"coalesce(lower({trim_cell(cell)}) IN ({header_names}), false)"


def zone(cell: str) -> str:
    """Return SQL that parses a zone name, treating blanks and ``NA`` as null."""
    return f"nullif(nullif({trim_cell(cell)}, ''), 'NA')"


def parse_date_cell(cell: str) -> str:
    """Return SQL that parses an ISO or day-first date, yielding null if invalid."""
    text = rf"""regexp_replace({cell}, '[\[\]''" \t\r\n]', '', 'g')"""
    return rf"""
        CASE WHEN contains({text}, '0000') THEN NULL
             WHEN regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') THEN try_strptime({text}, '%Y-%m-%d')
             WHEN regexp_full_match({text}, '\d\d/\d\d/\d\d\d\d') THEN try_strptime({text}, '%d/%m/%Y')
        END::DATE"""


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_number_cell(cell: str) -> str:
    """Return SQL that parses a cell as a finite double, yielding null if invalid."""
    numeric_text = (
        rf"regexp_extract({trim_cell(cell)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
    )
    return finite_or_null(f"try_cast({numeric_text} AS DOUBLE)")


def extract_file_stem(path: str) -> str:
    """Return SQL that extracts the file name without its directory or extension."""
    return rf"regexp_replace(string_split({path}, '/')[-1], '\.[^.]*$', '')"


def fold_to_ascii(text: str) -> str:
    """Return SQL that converts text to title-cased ASCII. DuckDB decomposes accented letters but not ligatures."""
    ascii_text = trim_cell(
        f"regexp_replace(strip_accents({text}), '[^[:ascii:]]', '', 'g')"
    )
    tokens = f"regexp_extract_all({ascii_text}, '[A-Za-z]+|[^A-Za-z]+')"
    return f"list_reduce({tokens}, lambda done, run: done || upper(run[1]) || lower(run[2:]), '')"


def clean_zone(name: str) -> str:
    """Return SQL that removes the "Zone de Santé" label from a name and converts it to title-cased ASCII."""
    return fold_to_ascii(
        rf"regexp_replace({name}, '(?i)zone de sant[eé][ \t\r\n]*', '', 'g')"
    )


def standing(lines: str) -> str:
    """Return a query that keeps the latest report per zone, date and metric, breaking ties by highest value."""
    return f"""
        SELECT zone, date, metric, value, received_at FROM ({lines})
        QUALIFY row_number() OVER (
            PARTITION BY zone, date, metric ORDER BY received_at DESC, value DESC NULLS LAST) = 1"""


PARSED_LINES = f"""
    SELECT {zone("nom")} AS zone, {parse_date_cell("date_text")} AS date,
           coalesce(string_split({extract_file_stem("file_name")}, '__')[2], 'value') AS metric,
           {parse_number_cell("value_text")} AS value, received_at
    FROM sitrep_lines WHERE NOT {is_header("nom")}
"""

KEYED_LINES = (
    f"SELECT * FROM ({PARSED_LINES}) WHERE zone IS NOT NULL AND date IS NOT NULL"
)

REPORTS = standing(KEYED_LINES)

MERGED_REPORTS = f"""
    SELECT zone, date, {format_each("max(value) FILTER (metric = '{0}') AS {0}", METRICS)}
    FROM ({standing(PARSED_LINES)}) GROUP BY zone, date
"""

PANEL = f"SELECT * FROM ({MERGED_REPORTS}) WHERE zone IS NOT NULL AND date IS NOT NULL"

STATIC_VALUES = f"""
    SELECT {zone("nom")} AS zone, {extract_file_stem("file_name")} AS metric, max({parse_number_cell("value_text")}) AS value
    FROM static_lines WHERE NOT {is_header("nom")} GROUP BY 1, 2
"""

CURRENT_ALIASES = """
    SELECT observed_name, arg_max(canonical_nom, alias_id) AS canonical_nom FROM zone_aliases
    WHERE observed_name IS NOT NULL AND canonical_nom IS NOT NULL GROUP BY observed_name
"""

SNAPSHOT = f"""
    SELECT zone_name AS zone, province, on_border, {finite_or_null("warning_score")} AS warning_score,
           {finite_or_null("next7d_prob")} AS next7d_prob, cumulative_cases, new_cases_last7, days_since_first_case,
           {finite_or_null("travel_time_min")} AS travel_time_min,
           {finite_or_null("population_density")} AS population_density, updated
    FROM zone_status
"""
