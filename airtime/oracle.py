"""DuckDB SQL stating what the jobs over raw spots and layouts return.

Each ``.sql`` file in ``airtime/operators/sql`` computes one job's result
over the raw tables registered as views under their own names.  Files
refer to one another with ``{{name}}`` (inlined as a subquery), to the
clean spot table as ``spots``, and to the parsing rules with
``{{measure:col}}``, ``{{junk:col}}`` and ``{{json_object:col}}``.  The
tests compare each job with its SQL."""

from __future__ import annotations

import re
from pathlib import Path

from airtime import catalog
from airtime.functions.layout_json import server_default_layout

SQL_DIR = Path(__file__).parent / "operators" / "sql"
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Job name -> SQL file computing its result (jobs that share a result).
ALIASES = {
    "refresh_rollup_views": "all_rollups",
}


def _stripped(col: str) -> str:
    return f"regexp_replace(regexp_replace({col}, '[$,]', '', 'g'), '^\\s+|\\s+$', '', 'g')"


def measure_sql(col: str) -> str:
    s = _stripped(col)
    return (f"coalesce(CASE WHEN regexp_full_match({s}, '{NUMBER}') "
            f"THEN TRY_CAST({s} AS DECIMAL(18,4)) END, CAST(0 AS DECIMAL(18,4)))")


def junk_sql(col: str) -> str:
    s = _stripped(col)
    valid = (f"coalesce(regexp_full_match({s}, '{NUMBER}') AND "
             f"TRY_CAST({s} AS DECIMAL(18,4)) IS NOT NULL, false)")
    return f"(coalesce(regexp_replace({col}, '^\\s+|\\s+$', '', 'g') <> '', false) AND NOT {valid})"


def json_object_sql(col: str) -> str:
    return (f"(CASE WHEN {col} IS NOT NULL AND json_valid({col}) "
            f"THEN json_type({col}) = 'OBJECT' ELSE false END)")


MONTH_DAY_YEAR = "'([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})'"
YEAR_MONTH_DAY = "'([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})'"


def date_sql(col: str) -> str:
    """Air-date parsing of a text column, as in ``clean_spots.sql``."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"

    def part(pattern: str, group: int) -> str:
        return f"CAST(regexp_extract({t}, {pattern}, {group}) AS INT)"

    def rolled(pattern: str, y: int, m: int, d: int) -> str:
        return (f"CASE WHEN {part(pattern, y)} >= 1 THEN CAST(make_date({part(pattern, y)}, 1, 1) "
                f"+ to_months({part(pattern, m)} - 1) + to_days({part(pattern, d)} - 1) AS DATE) END")

    return (f"(CASE WHEN regexp_full_match({t}, {MONTH_DAY_YEAR}) THEN {rolled(MONTH_DAY_YEAR, 3, 1, 2)} "
            f"WHEN regexp_full_match({t}, {YEAR_MONTH_DAY}) THEN {rolled(YEAR_MONTH_DAY, 1, 2, 3)} "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({t}, '%Y/%m/%d') AS DATE) "
            f"WHEN regexp_full_match({t}, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}') "
            f"THEN COALESCE(CAST(try_strptime({t}, '%b %d, %Y') AS DATE), "
            f"CAST(try_strptime({t}, '%B %d, %Y') AS DATE)) END)")


def cell_of_sql(spec: str) -> str:
    """Cell ``n`` (from 1) of a list of raw CSV cells: unquoted, doubled
    quotes undone, empty as NULL."""
    cells, n = spec.rsplit(":", 1)
    c = f"{cells}[{n}]"
    unquoted = (f"CASE WHEN len({c}) >= 2 AND starts_with({c}, '\"') AND ends_with({c}, '\"') "
                f"THEN replace({c}[2:-2], '\"\"', '\"') ELSE {c} END")
    return f"(CASE WHEN {c} IS NULL OR {c} = '' OR {c} = '\"\"' THEN NULL ELSE {unquoted} END)"


def cell_sql(n: str) -> str:
    return cell_of_sql(f"raw_cells:{n}")


def money_sql(col: str, digits: int) -> str:
    r = f"round({col}, {digits})"
    return (f"(CASE WHEN {r} < 0 THEN '-' ELSE '' END || '$' || "
            f"format('{{:,.{digits}f}}', abs({r})))")


def ratio_text_sql(spec: str) -> str:
    """Exact ratio text: ``num * factor / max(den, 1)`` rounded half away
    from zero to ``digits`` decimals with integer arithmetic, printed with
    thousands separators; ``kind`` is money ($), times (x) or percent (%)."""
    num, den, digits, kind, factor = spec.split(":")
    d = int(digits)
    n = f"CAST({num} * {factor} * 10000 AS HUGEINT)"
    m = f"CAST(greatest({den}, 1) * 10000 AS HUGEINT)"
    q = f"((2 * abs({n}) * {10 ** d} + {m}) // (2 * {m}))"
    sign = f"CASE WHEN {n} < 0 AND {q} > 0 THEN '-' ELSE '' END"
    body = (f"format('{{:,}}', {q} // {10 ** d}) || '.' || "
            f"lpad(CAST({q} % {10 ** d} AS VARCHAR), {d}, '0')")
    prefix, suffix = {"money": ("'$'", "''"), "times": ("''", "'x'"), "percent": ("''", "'%'")}[kind]
    return f"({sign} || {prefix} || {body} || {suffix})"


def grouped_sql(col: str) -> str:
    r = f"round({col}, 3)"
    text = f"format('{{:,.3f}}', abs({r}))"
    trimmed = f"rtrim(rtrim({text}, '0'), '.')"
    return f"(CASE WHEN {r} < 0 THEN '-' ELSE '' END || {trimmed})"


def modules_array_sql(col: str) -> str:
    return (f"(CASE WHEN {col} IS NOT NULL AND json_valid({col}) THEN "
            f"coalesce(json_type({col}) = 'OBJECT' AND json_type({col}, '$.modules') = 'ARRAY', false) "
            f"ELSE false END)")


def module_grain_sql(expr: str) -> str:
    cases = " ".join(f"WHEN '{m}' THEN '{g}'" for m, g in catalog.MODULE_GRAINS.items() if g)
    return f"(CASE {expr} {cases} END)"


def _list(values: list[str]) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


def _constants() -> dict[str, str]:
    return {
        "default_layout": "'" + server_default_layout().replace("'", "''") + "'",
        "default_modules": _list(catalog.DEFAULT_MODULES),
        "known_modules": "(" + ", ".join(f"'{m}'" for m in catalog.MODULE_GRAINS) + ")",
        "default_metrics": _list(catalog.DEFAULT_METRICS),
        "metric_catalog": _list(catalog.METRIC_CATALOG),
        "metric_count": str(len(catalog.METRIC_CATALOG)),
        "kpi_keys": _list([k for k, _, _ in catalog.KPI_CATALOG]),
        "kpi_labels": _list([label for _, label, _ in catalog.KPI_CATALOG]),
        "default_kpis": _list(catalog.DEFAULT_KPIS),
    }


# Parameters of the registered runs of jobs that take them.
_PAYLOAD_TOTALS = ("SELECT client_id, spend AS total_spend, impressions AS total_impressions, "
                   "responses AS total_responses, conversions AS total_conversions, "
                   "revenue AS total_revenue FROM ({{payload_rollups}}) WHERE grain = 'total'")
_PAYLOAD_DAILY = ("SELECT client_id, air_date, spend, impressions, responses, conversions, revenue, "
                  "spot_count FROM ({{payload_rollups}}) WHERE grain = 'daily'")
JOB_PARAMS = {
    "upload_rollups": {"spots_sql": "SELECT * FROM ({{ingest_spot_uploads}})"},
    "incremental_rollup_refresh": {"spots_sql": "SELECT * FROM ({{clean_spots}}) WHERE ingested_at "
                                                "<= TIMESTAMPTZ '2026-01-01 00:00:00+00'"},
    "payload_reconciliation": {"spots_sql": "SELECT s.* FROM ({{clean_spots}}) s JOIN ({{latest_payloads}}) p USING (client_id) "
                                            "WHERE s.ingested_at <= p.fetched_at"},
}


def _raw(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _expand(sql: str, params: dict[str, str]) -> str:
    def repl(m: re.Match) -> str:
        token = m.group(1)
        if ":" in token:
            kind, col = token.split(":", 1)
            return {"measure": measure_sql, "junk": junk_sql, "json_object": json_object_sql,
                    "modules_array": modules_array_sql, "date": date_sql, "cell": cell_sql,
                    "money0": lambda c: money_sql(c, 0), "money2": lambda c: money_sql(c, 2),
                    "grouped": grouped_sql, "ratio": ratio_text_sql,
                    "module_grain": module_grain_sql}[kind](col)
        if token in params:
            return _expand(params[token], params)
        return _expand(_raw(token), params)
    previous = None
    while previous != sql:
        previous = sql
        sql = re.sub(r"\{\{([a-z0-9_:.]+)\}\}", repl, sql)
    return sql


def _clean_with_text() -> str:
    clean = _raw("clean_spots").replace(
        "  ingested_at\nFROM", "  ingested_at, spot_date, cost, raw_impressions, raw_responses,"
        " sale, action_revenue\nFROM")
    clean = clean.replace("{{measure:impressions}}", "{{measure:raw_impressions}}")
    clean = clean.replace("{{measure:responses}}", "{{measure:raw_responses}}")
    clean = clean.replace("SELECT *, regexp_replace", "SELECT *, impressions AS raw_impressions, "
                          "responses AS raw_responses, regexp_replace")
    return clean


def job_sql(name: str, **params: str) -> str:
    """Complete DuckDB SQL for one job."""
    target = ALIASES.get(name, name)
    params = {**_constants(), **JOB_PARAMS.get(name, {}), **params}
    params.setdefault("change_filter", "")
    params.setdefault("kpi_join", "LEFT")
    params["clean_spots_with_text"] = _expand(_clean_with_text(), params)
    body = _expand(_raw(target), params)
    spots = _expand(params.get("spots_sql") or _raw("clean_spots"), params)
    stripped = re.sub(r"^(\s*--[^\n]*\n)*\s*", "", body)
    if stripped.upper().startswith("WITH "):
        return f"WITH spots AS ({spots}),\n{stripped[5:]}"
    return f"WITH spots AS ({spots})\n{body}"


def job_names() -> list[str]:
    helpers = {"clean_spots", "breakdowns", "shown_rows", "module_lists", "module_entries",
               "metric_selection", "kpi_values", "daily_metric_selection", "payload_elements",
               "payload_weekdays", "payload_rollups", "upload_records", "exact_breakdowns", "spots_by_view_row",
               "latest_payloads"}
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in helpers)
    return names + sorted(ALIASES)


def all_sql() -> dict[str, str]:
    return {name: job_sql(name) for name in job_names()}
