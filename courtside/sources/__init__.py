"""Table readers and writers."""

from courtside.sources.tables import (
    PLAYER_RAW_COLUMNS,
    PLAYER_RAW_SCHEMA,
    PLAYER_REQUIRED_COLUMNS,
    SALARY_RAW_COLUMNS,
    SALARY_RAW_SCHEMA,
    SALARY_REQUIRED_COLUMNS,
    MissingColumnsError,
    read_cohort_requests,
    read_csv_text,
    read_players_raw,
    read_salaries_raw,
    read_table,
    require_columns,
    table_path,
)

__all__ = [
    "PLAYER_RAW_COLUMNS",
    "PLAYER_RAW_SCHEMA",
    "PLAYER_REQUIRED_COLUMNS",
    "SALARY_RAW_COLUMNS",
    "SALARY_RAW_SCHEMA",
    "SALARY_REQUIRED_COLUMNS",
    "MissingColumnsError",
    "read_cohort_requests",
    "read_csv_text",
    "read_players_raw",
    "read_salaries_raw",
    "read_table",
    "require_columns",
    "table_path",
]
