"""Reference SQL pieces shared by the per-query SQL constants.

Each plans module keeps, next to its jobs, a SQL text per job that states the
same result over the register tables (registered as views named after the
tables). The tests run them in DuckDB and compare. They are written in
portable SQL with DuckDB's list functions; they are a specification, not an
execution path.
"""

from __future__ import annotations

# Lines of visible files (base name not starting with '_' or '.'), with one
# U+FEFF removed from line 1, and their ';' fields with trailing empty fields
# dropped.
VISIBLE_LINES_CTE = r"""
vis AS (
  SELECT l.line_id, l.file_id, l.line_no,
         CASE WHEN l.line_no = 1 AND starts_with(l.value, chr(65279))
              THEN substr(l.value, 2) ELSE l.value END AS value
  FROM name_lines l JOIN name_files f ON l.file_id = f.file_id
  WHERE NOT (starts_with(regexp_extract(f.file_path, '[^/]*$'), '_')
             OR starts_with(regexp_extract(f.file_path, '[^/]*$'), '.'))
),
fields AS (
  SELECT *,
         CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ';'), ';') END AS f
  FROM vis
)
"""


def split_list(expr: str, sep: str = ",") -> str:
    """SQL for splitting ``expr`` on ``sep`` with trailing empty elements dropped."""
    return (
        f"(CASE WHEN {expr} <> '' AND rtrim({expr}, '{sep}') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({expr}, '{sep}'), '{sep}') END)"
    )


_UNICODE_TRIM = (
    "'^[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
    "\\x{202F}\\x{205F}\\x{3000}]+|[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$'"
)


def clean_text(expr: str) -> str:
    """SQL for ``expr`` without Unicode white space at both ends, lower-cased."""
    return f"lower(regexp_replace({expr}, {_UNICODE_TRIM}, '', 'g'))"


def clean_key(expr: str) -> str:
    """SQL for the origin key of an element: '?' when empty, else trimmed of U+0000-U+0020."""
    return (
        f"(CASE WHEN {expr} = '' THEN '?' "
        f"ELSE regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') END)"
    )


def gender_label(list_expr: str) -> str:
    """SQL for the label of a genders list: null unless it has exactly one element."""
    return (
        f"(CASE WHEN len({list_expr}) = 1 THEN "
        f"CASE WHEN starts_with({list_expr}[1], 'm') THEN 'male' ELSE 'female' END END)"
    )
