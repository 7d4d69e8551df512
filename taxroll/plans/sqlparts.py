"""Building blocks of the reference SQL that states what each query returns.

The reference SQL is plain DuckDB-dialect SQL over the raw tables registered as
views under their own names.  It is an independent second statement of each
query's meaning, written the straightforward way, and the test suite compares
the Spark plans with it.  These helpers spell each cleaning rule once in SQL so
the statements stay readable.
"""

from __future__ import annotations

from taxroll import specs

INT_RE = r"^[+-]?[0-9]+(\.[0-9]*)?$"
DEC_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
US_DATE_RE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def q(name: str) -> str:
    return f'"{name}"'


def lenient_int(c: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({c}), '{INT_RE}') "
            f"THEN TRY_CAST(regexp_extract(trim({c}), '^([+-]?[0-9]+)', 1) AS INTEGER) END")


def exact_decimal(c: str, p: int = 15) -> str:
    return (f"CASE WHEN regexp_matches(trim({c}), '{DEC_RE}') "
            f"THEN TRY_CAST(trim({c}) AS DECIMAL({p},2)) END")


def feed_money(c: str, p: int = 15) -> str:
    s = f"regexp_replace({c}, '[^0-9.\\-]', '', 'g')"
    return (f"CASE WHEN {c} NOT IN ('', 'NULL', '0.00') AND regexp_matches({s}, '{DEC_RE}') "
            f"THEN TRY_CAST({s} AS DECIMAL({p},2)) END")


def us_date(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '{US_DATE_RE}') "
            f"THEN TRY_CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END")


def _no_placeholder(expr: str) -> str:
    return f"CASE WHEN CAST({expr} AS DATE) <> DATE '1900-01-01' THEN {expr} END"


def notice_date(c: str) -> str:
    return _no_placeholder(us_date(c))


def prefix_date(c: str) -> str:
    head = f"substr({c}, 1, 10)"
    return _no_placeholder(f"CASE WHEN regexp_matches({head}, '{ISO_DATE_RE}') "
                           f"THEN TRY_CAST(try_strptime({head}, '%Y-%m-%d') AS DATE) END")


def timestamp_micros(c: str) -> str:
    return _no_placeholder(f"CASE WHEN regexp_matches({c}, '{TS_RE}') "
                           f"THEN TRY_CAST(substr({c}, 1, 26) AS TIMESTAMP) END")


def norm_name(c: str) -> str:
    return f"upper(trim(regexp_replace({c}, ' +', ' ', 'g')))"


def feed_null(c: str) -> str:
    return f"CASE WHEN {c} NOT IN ('', 'NULL') THEN {c} END"


def least_row_order(table: str) -> str:
    """ORDER BY list that ranks rows by their raw text columns in file order, NULL last."""
    return ", ".join(f"{q(c)} ASC NULLS LAST" for c in specs.RAW_COLUMNS[table])


# --- core tables -------------------------------------------------------------

def core_typed_expr(spec: specs.TableSpec, c: str) -> str:
    t = spec.type_of(c)
    if t == "int":
        return lenient_int(q(c))
    if t.startswith("dec:"):
        return exact_decimal(q(c), int(t[4:]))
    if t == "date":
        return us_date(q(c))
    if c in spec.widths:
        return f"substr({q(c)}, 1, {spec.widths[c]})"
    return q(c)


def core_key_exprs(spec: specs.TableSpec) -> list[str]:
    return [lenient_int(q(k)) if spec.type_of(k) == "int" else q(k) for k in spec.key]


def core_dedup(table: str) -> str:
    """One typed row per key of a core table: the least raw row wins."""
    spec = specs.CORE_TABLES[table]
    cols = ", ".join(f"{core_typed_expr(spec, c)} AS {q(c)}" for c in specs.RAW_COLUMNS[table])
    part = ", ".join(core_key_exprs(spec))
    return (f"SELECT {cols} FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY {part} ORDER BY {least_row_order(table)}) = 1")


def core_loaded_ctes(tables: tuple[str, ...]) -> str:
    """WITH-clause bodies defining ``<table>_kept`` for the requested core tables.

    Kept rows are typed, one per key, and have their parent among the kept rows
    of the parent table (parents first); rows with a NULL key part are dropped.
    """
    need: list[str] = []

    def add(t: str) -> None:
        spec = specs.CORE_TABLES[t]
        if spec.parent:
            add(spec.parent)
        if t not in need:
            need.append(t)

    for t in tables:
        add(t)
    parts = []
    for t in need:
        spec = specs.CORE_TABLES[t]
        notnull = " AND ".join(f"d.{q(k)} IS NOT NULL" for k in spec.key)
        body = f"SELECT d.* FROM ({core_dedup(t)}) d WHERE {notnull}"
        if spec.parent:
            cond = " AND ".join(f"p.{q(k)} = d.{q(k)}" for k in spec.parent_key)
            body += f" AND EXISTS (SELECT 1 FROM {spec.parent}_kept p WHERE {cond})"
        parts.append(f"{t}_kept AS ({body})")
    return ",\n".join(parts)


CLEAN_ACCOUNT_INFO_BODY = core_dedup("account_info")


def clean_account_values_body() -> str:
    """account_apprl_year deduplicated, restricted to account-years in account_info."""
    return (f"SELECT v.* FROM ({core_dedup('account_apprl_year')}) v "
            f"WHERE EXISTS (SELECT 1 FROM account_info i WHERE i.account_num = v.account_num "
            f"AND {lenient_int('i.appraisal_yr')} = v.appraisal_yr)")


# --- protests and notices ---------------------------------------------------------

def protest_typed_expr(c: str) -> str:
    spec = specs.APPRAISAL_REVIEW_BOARD
    t = spec.type_of(c)
    if t == "int":
        return lenient_int(feed_null(q(c)))
    if t == "ts":
        return timestamp_micros(q(c))
    if t == "date":
        return prefix_date(q(c))
    if t == "money":
        return feed_money(q(c))
    expr = feed_null(q(c))
    if c in spec.widths:
        expr = f"substr({expr}, 1, {spec.widths[c]})"
    return expr


def loaded_protests_body() -> str:
    """The protest table as loaded: typed, one row per key, current rows winning."""
    cols = [c for c in specs.RAW_COLUMNS["appraisal_review_board"] if c != "source_file"]
    typed = ", ".join(f"{protest_typed_expr(c)} AS {q(c)}" for c in cols)
    active = "ends_with(source_file, '_current.csv')"
    return (f"SELECT {typed}, {active} AS active FROM appraisal_review_board "
            f"QUALIFY row_number() OVER (PARTITION BY {lenient_int(feed_null('protest_yr'))}, "
            f"{feed_null('account_num')} ORDER BY {active} DESC, "
            f"{least_row_order('appraisal_review_board')}) = 1")


def notice_type_expr() -> str:
    return "regexp_extract(source_file, '(RES_COM|BPP)_[^/]*$', 1)"


def notice_typed_expr(c: str) -> str:
    spec = specs.APPRAISAL_NOTICES
    t = spec.type_of(c)
    if t == "int":
        return lenient_int(feed_null(q(c)))
    if t == "money":
        return feed_money(q(c))
    if t == "notice_date":
        return notice_date(q(c))
    expr = feed_null(q(c))
    if c in spec.widths:
        expr = f"substr({expr}, 1, {spec.widths[c]})"
    return expr


def loaded_notices_body() -> str:
    """The notice table as loaded: typed, one row per (year, account, notice type)."""
    cols = [c for c in specs.RAW_COLUMNS["appraisal_notices"] if c != "source_file"]
    typed = ", ".join(f"{notice_typed_expr(c)} AS {q(c)}" for c in cols)
    ptype = notice_type_expr()
    return (f"SELECT {typed}, {ptype} AS property_type FROM appraisal_notices "
            f"QUALIFY row_number() OVER (PARTITION BY {lenient_int(feed_null('appraisal_yr'))}, "
            f"{feed_null('account_num')}, {ptype} "
            f"ORDER BY {least_row_order('appraisal_notices')}) = 1")
