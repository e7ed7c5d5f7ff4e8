"""Readers for the raw roster, salary and cohort-request tables.

Raw player and salary data arrive as text: every column is a nullable
string, numbers included. Readers bind columns by header name, never by
position, and fail early when a column the jobs need is missing.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Raw player columns, as scraped (all text).
PLAYER_RAW_COLUMNS: tuple[str, ...] = (
    "id",
    "birth_date",
    "birth_place",
    "career_ast",
    "career_fg_pct",
    "career_fg3_pct",
    "career_ft_pct",
    "career_g",
    "career_per",
    "career_pts",
    "career_ws",
    "career_efg_pct",
    "career_trb",
    "college",
    "draft_pick",
    "draft_round",
    "draft_team",
    "draft_year",
    "height",
    "high_school",
    "name",
    "position",
    "shoots",
    "weight",
)

# Raw player columns the cleaning jobs read; the other nine are dropped.
PLAYER_REQUIRED_COLUMNS: tuple[str, ...] = (
    "id",
    "career_ast",
    "career_fg_pct",
    "career_fg3_pct",
    "career_ft_pct",
    "career_g",
    "career_pts",
    "career_trb",
    "college",
    "draft_pick",
    "draft_round",
    "draft_team",
    "draft_year",
    "name",
    "position",
)

# Raw salary columns (all text).
SALARY_RAW_COLUMNS: tuple[str, ...] = (
    "league",
    "player_id",
    "salary",
    "season",
    "season_end",
    "season_start",
    "team",
)

# Raw salary columns the cleaning job keeps.
SALARY_REQUIRED_COLUMNS: tuple[str, ...] = ("player_id", "salary", "season_end", "season_start")

PLAYER_RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in PLAYER_RAW_COLUMNS])
SALARY_RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in SALARY_RAW_COLUMNS])


# Headers of player exports that differ from the raw column names by more than upper and lower case.
EXPORT_HEADERS: dict[str, str] = {
    "_id": "id",
    "birthDate": "birth_date",
    "birthPlace": "birth_place",
    "career_FG%": "career_fg_pct",
    "career_FG3%": "career_fg3_pct",
    "career_FT%": "career_ft_pct",
    "career_eFG%": "career_efg_pct",
    "highSchool": "high_school",
}


class MissingColumnsError(ValueError):
    """A raw input lacks columns a job needs."""


def with_raw_names(df: DataFrame) -> DataFrame:
    """The same rows with the raw names of player and salary columns, whichever headers they came with.

    Columns of other names stay as they are, as does an export header beside
    a column that has the raw name already.
    """
    raw = {c.lower(): c for c in (*PLAYER_RAW_COLUMNS, *SALARY_RAW_COLUMNS)}
    exported = {header.lower(): name for header, name in EXPORT_HEADERS.items()}
    present = {c.lower() for c in df.columns}
    renamed = {}
    for column in df.columns:
        name = raw.get(column.lower()) or exported.get(column.lower(), column)
        if name != column and (name.lower() == column.lower() or name not in present):
            renamed[column] = name
    return df.withColumnsRenamed(renamed) if renamed else df


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise when any required column is absent."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")
    return df


def table_path(folder: str, name: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def read_players_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw player rows, checked for the columns cleaning needs."""
    return require_columns(with_raw_names(read_table(spark, folder, "players_raw")), PLAYER_REQUIRED_COLUMNS, "players_raw")


def read_salaries_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw salary rows, checked for the columns cleaning needs."""
    return require_columns(
        with_raw_names(read_table(spark, folder, "salaries_raw")), SALARY_REQUIRED_COLUMNS, "salaries_raw"
    )


def read_cohort_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cohort requests (one row per request)."""
    return read_table(spark, folder, "cohort_requests")


def read_csv_text(spark: SparkSession, path: str | list[str], required: Iterable[str], multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header, every column as text, bound by header name in every file.

    Headers may be the raw column names or those of ``EXPORT_HEADERS``.

    Spark binds all files of one read by the first one's header, so files
    are grouped by their header lines and each group is read by itself.
    Inference is off, so every column stays a string, and surrounding spaces
    are kept. Empty fields read as NULL, as do columns that only other files
    have. Fails when a file lacks a required column; files without any line
    are passed over. ``multi_line`` allows line breaks inside quoted fields,
    but makes each file one task.
    """
    required = list(required)
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )
    files = [unquote(file) for file in reader.csv(path).inputFiles()]
    with ThreadPoolExecutor(max_workers=16) as pool:
        headers = list(pool.map(lambda file: tuple(reader.csv(file).columns), files))
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers, strict=True):
        if header:
            groups.setdefault(header, []).append(file)
    if not groups:
        raise MissingColumnsError(f"CSV input {path} has no header")
    parts = [require_columns(with_raw_names(reader.csv(group)), required, f"CSV input {group[0]}") for group in groups.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
