"""DuckDB reference SQL that tests compare with the Spark profiling queries. View names match the table names."""

from __future__ import annotations

from collections.abc import Iterable

from tablesmith.queries.profiling import TOP_MEASURES
from tablesmith.stays import (
    ADMISSION_COLUMNS,
    CATEGORICAL_COLUMNS,
    BINARY_COLUMNS,
    ID_COLUMNS,
    CONTINUOUS_COLUMNS,
    NON_NEGATIVE_COLUMNS,
    TARGET,
)

_COLUMN_ORDER = (
    *ID_COLUMNS,
    TARGET,
    *ADMISSION_COLUMNS,
    *CATEGORICAL_COLUMNS,
    *BINARY_COLUMNS,
    *CONTINUOUS_COLUMNS[len(ADMISSION_COLUMNS) :],
)


def unpivot_sql(table: str, columns: Iterable[str], dtype: str = "DOUBLE") -> str:
    """Build an unpivot subquery with ``id``, ``hospital``, ``outcome``, ``column_name`` and ``x`` (null if missing)."""
    names = list(columns)
    value_exprs = (
        (
            f"if(isfinite({name}), {name} + 0, NULL)"
            if name in CONTINUOUS_COLUMNS
            else name
        )
        for name in names
    )
    return f"""(
        SELECT encounter_id AS id, hospital_id AS hospital, hospital_death AS outcome,
               unnest({names}) AS column_name, unnest([{", ".join(f"{expr}::{dtype}" for expr in value_exprs)}]) AS x
        FROM {table})"""


def _binning_ctes(unpivoted_sql: str, n_bins: int) -> str:
    return f"""
        cells AS ({unpivoted_sql}),
        ranges AS (
            SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
            FROM cells GROUP BY column_name HAVING count(x) > 0),
        binned AS (
            SELECT cells.*, if(x IS NULL, -1, least({n_bins - 1}, floor({n_bins} * (x - lo) / (hi - lo))))::INTEGER AS bin
            FROM cells LEFT JOIN ranges USING (column_name)),
        bins AS (SELECT *, unnest(range({n_bins}))::INTEGER AS bin FROM ranges)"""


def _unpivot_both_tables(columns: Iterable[str], dtype: str) -> str:
    return f"""
        SELECT *, true AS is_train FROM {unpivot_sql("encounters", columns, dtype)}
        UNION ALL SELECT *, false FROM {unpivot_sql("unlabeled_encounters", columns, dtype)}"""


COLUMN_PROFILE = f"""
    SELECT column_name, count(*) AS n_rows, count(x) AS n_present, count(*) - count(x) AS n_missing,
           min(x) AS min_value, max(x) AS max_value, sum(x) AS sum_value, avg(x) AS mean_value
    FROM {unpivot_sql("encounters", (TARGET, *CONTINUOUS_COLUMNS, *BINARY_COLUMNS))} GROUP BY column_name
    UNION ALL
    SELECT column_name, count(*), count(x), count(*) - count(x), NULL, NULL, NULL, NULL
    FROM {unpivot_sql("encounters", ID_COLUMNS + CATEGORICAL_COLUMNS, "VARCHAR")} GROUP BY column_name"""

CARDINALITY_SCREEN = f"""
    SELECT column_name, count(DISTINCT x) AS n_distinct, count(DISTINCT x) < 30000 AS few_enough
    FROM {unpivot_sql("encounters", _COLUMN_ORDER, "VARCHAR")} GROUP BY column_name"""

VALUE_COUNTS_BY_OUTCOME = f"""
    SELECT column_name, x AS value_text, count(*) AS n_rows,
           count(*) FILTER (outcome = 0) AS n_survived, count(*) FILTER (outcome = 1) AS n_died,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, x) AS place
    FROM {unpivot_sql("encounters", CATEGORICAL_COLUMNS + BINARY_COLUMNS, "VARCHAR")} WHERE x IS NOT NULL GROUP BY column_name, x"""

RISK_VALIDITY_SEGMENTS = f"""
    WITH offered AS (
        SELECT *, unnest(['missing', 'negative', 'valid']) AS segment,
               CASE WHEN x IS NULL THEN 'missing' WHEN x < 0 THEN 'negative' ELSE 'valid' END AS own
        FROM {unpivot_sql("encounters", NON_NEGATIVE_COLUMNS)})
    SELECT column_name, segment, count(*) FILTER (own = segment) AS n_rows,
           count(*) FILTER (own = segment AND outcome IN (0, 1)) AS n_labelled,
           count(*) FILTER (own = segment AND outcome = 1) AS n_died, n_died / nullif(n_labelled, 0) AS death_rate
    FROM offered GROUP BY column_name, segment"""

COMPLETENESS_BY_HOSPITAL = f"""
    SELECT if(grouping(hospital) = 1, 'all', hospital::VARCHAR) AS scope, column_name,
           count(*) AS n_rows, count(x) AS n_present, count(x) / count(*) AS present_share
    FROM {unpivot_sql("encounters", _COLUMN_ORDER, "VARCHAR")}
    GROUP BY column_name, ROLLUP (hospital) HAVING grouping(hospital) = 1 OR hospital IS NOT NULL"""

_PRESENCE = ", ".join(
    f"if({f'isfinite({name})' if name in CONTINUOUS_COLUMNS else f'{name} IS NOT NULL'}, '1', '0')"
    for name in _COLUMN_ORDER
)
NULLITY_MATRIX = f"""
    WITH patterns AS (SELECT encounter_id, concat({_PRESENCE}) AS presence FROM encounters),
    counted AS (SELECT *, length(replace(presence, '0', ''))::INTEGER AS n_present FROM patterns)
    SELECT *, row_number() OVER (ORDER BY n_present, encounter_id) AS place FROM counted"""

HISTOGRAMS = f"""
    WITH {_binning_ctes(unpivot_sql("encounters", CONTINUOUS_COLUMNS), 100)}
    SELECT column_name, bin, lo + bin * (hi - lo) / 100 AS bin_lo, lo + (bin + 1) * (hi - lo) / 100 AS bin_hi,
           count(x) AS n_values
    FROM bins LEFT JOIN binned USING (column_name, bin) GROUP BY column_name, bin, lo, hi"""

NUMERIC_DRIFT = f"""
    WITH {_binning_ctes(_unpivot_both_tables(CONTINUOUS_COLUMNS, "DOUBLE"), 10)},
    counts AS (
        SELECT column_name, bin, lo + bin * (hi - lo) / 10 AS bin_lo,
               count(*) FILTER (is_train) AS train_count, count(*) FILTER (NOT is_train) AS unlabeled_count
        FROM bins LEFT JOIN binned USING (column_name, bin) GROUP BY column_name, bin, lo, hi)
    SELECT *, train_count / nullif(sum(train_count) OVER own, 0) AS train_share,
           unlabeled_count / nullif(sum(unlabeled_count) OVER own, 0) AS unlabeled_share
    FROM counts WINDOW own AS (PARTITION BY column_name)"""

CATEGORY_DRIFT = f"""
    WITH counts AS (
        SELECT column_name, x AS value_text,
               count(*) FILTER (is_train) AS train_count, count(*) FILTER (NOT is_train) AS unlabeled_count
        FROM ({_unpivot_both_tables(CATEGORICAL_COLUMNS + BINARY_COLUMNS, "VARCHAR")}) WHERE x IS NOT NULL GROUP BY column_name, x)
    SELECT *, train_count / nullif(sum(train_count) OVER own, 0) AS train_share,
           unlabeled_count / nullif(sum(unlabeled_count) OVER own, 0) AS unlabeled_share
    FROM counts WINDOW own AS (PARTITION BY column_name)"""

PAIR_DENSITY = f"""
    WITH {_binning_ctes(f"SELECT * FROM {unpivot_sql('encounters', TOP_MEASURES[:10])} WHERE outcome IN (0, 1)", 10)}
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.bin AS bin_a, b.bin AS bin_b,
           a.outcome AS hospital_death, count(*) AS n_rows
    FROM binned a JOIN binned b ON a.id = b.id AND a.column_name < b.column_name GROUP BY ALL"""

BOX_STATS = """
    WITH rates AS (
        SELECT apache_3j_bodysystem, d1_heartrate_min AS x FROM encounters
        WHERE apache_3j_bodysystem IS NOT NULL AND isfinite(d1_heartrate_min)),
    boxes AS (
        SELECT apache_3j_bodysystem, count(*) AS n_values,
               quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3
        FROM rates GROUP BY apache_3j_bodysystem)
    SELECT apache_3j_bodysystem, n_values, q1, q2, q3,
           least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
           greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
           count(*) FILTER (x NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS n_outliers
    FROM boxes JOIN rates USING (apache_3j_bodysystem) GROUP BY apache_3j_bodysystem, n_values, q1, q2, q3"""

GROUPED_KDE = """
    WITH rates AS (
        SELECT icu_admit_source, d1_resprate_min AS v FROM encounters
        WHERE icu_admit_source IS NOT NULL AND isfinite(d1_resprate_min)),
    shapes AS (
        SELECT icu_admit_source, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h
        FROM rates GROUP BY icu_admit_source HAVING min(v) < max(v)),
    numbered AS (SELECT *, unnest(range(500))::INTEGER AS point_no FROM shapes),
    points AS (SELECT *, lo + point_no * (hi - lo) / 499 AS x FROM numbered)
    SELECT icu_admit_source, point_no, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM points JOIN rates USING (icu_admit_source) GROUP BY ALL"""

PRIOR_RISK_BY_OUTCOME = """
    WITH risks AS (
        SELECT hospital_death, apache_4a_hospital_death_prob AS x FROM encounters
        WHERE hospital_death IN (0, 1) AND isfinite(x) AND x >= 0),
    edges AS (
        SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi FROM risks)
    SELECT hospital_death, bin::INTEGER AS bin,
           lo + bin * (hi - lo) / 10 AS bin_lo, lo + (bin + 1) * (hi - lo) / 10 AS bin_hi,
           count(*) FILTER (least(9, floor(10 * (x - lo) / (hi - lo))) = bin) AS n_values
    FROM risks, edges, range(10) bins(bin) GROUP BY hospital_death, bin, lo, hi"""
