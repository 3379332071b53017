"""DuckDB reference SQL that the tests compare with the feature queries. View names match the table names."""

from tablesmith.queries.profiling_sql import unpivot_sql
from tablesmith.stays import (
    DIAGNOSES,
    CONTINUOUS_COLUMNS,
    NON_NEGATIVE_COLUMNS,
    PRIOR_RISK,
    NOMINAL_COLUMNS,
)

_NEGATIVE_INDICATORS = ", ".join(
    f"coalesce(isfinite({name}) AND {name} < 0, false) AS {name}_is_bad"
    for name in NON_NEGATIVE_COLUMNS
)
ENGINEERED_FEATURES = f"""
    WITH measured AS (SELECT *, if(isfinite(height), height / 100, NULL) AS metres FROM encounters),
    divided AS (SELECT *, weight / nullif(metres * metres, 0) AS ratio FROM measured),
    indexed AS (SELECT *, if(isfinite(ratio), ratio, NULL) AS mass FROM divided)
    SELECT encounter_id, metres AS height, mass AS bmi,
           CASE WHEN mass < 15 THEN 'very severely underweight' WHEN mass < 16 THEN 'severely weight'
                WHEN mass < 18.5 THEN 'underweight' WHEN mass < 25 THEN 'healthy weight'
                WHEN mass < 30 THEN 'overweight' WHEN mass < 35 THEN 'class 1' WHEN mass < 40 THEN 'class 2'
                WHEN mass >= 40 THEN 'class 3' END AS weightclass,
           {_NEGATIVE_INDICATORS},
           coalesce(hospital_admit_source IN ('ICU', 'Other ICU', 'ICU to SDU'), false) AS hospital_admit_source_is_icu,
           coalesce(ethnicity = 'Other/Unknown', true) AS ethnicity_is_unknown,
           coalesce(icu_type IN ('CTICU', 'CCU-CTICU', 'Cardiac ICU', 'CSICU'), false) AS icu_type_is_cardiac,
           coalesce(apache_2_bodysystem IN ('Undefined Diagnoses', 'Undefined diagnoses'), true)
               AS apache_2_bodysystem_is_undefined
    FROM indexed"""

NULL_PATTERN_FLAGS = """
    SELECT encounter_id,
           isfinite(d1_heartrate_min) IS NOT TRUE AND isfinite(d1_temp_max) IS NOT TRUE AS both_missing,
           isfinite(d1_heartrate_min) IS NOT TRUE AND isfinite(d1_temp_max) IS TRUE AS only_heartrate_missing
    FROM encounters"""

_ENCODED_COLUMNS = ("bmi", *DIAGNOSES)
LARGE_VOCABULARY_CODES = f"""
    WITH fitted AS {unpivot_sql("encounters", _ENCODED_COLUMNS)},
    vocabulary AS (
        SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) - 1 AS code
        FROM fitted WHERE x IS NOT NULL GROUP BY column_name, x),
    sizes AS (
        SELECT column_name, count(DISTINCT x) AS k, count(x) < count(*) AS has_gap FROM fitted GROUP BY column_name),
    cells AS (
        SELECT 'encounters' AS source, * FROM fitted
        UNION ALL SELECT 'unlabeled_encounters', * FROM {unpivot_sql("unlabeled_encounters", _ENCODED_COLUMNS)}),
    coded AS (
        SELECT source, id, column_name, coalesce(code, k + if(x IS NULL AND has_gap, 1, 0)) AS code
        FROM cells JOIN sizes USING (column_name) LEFT JOIN vocabulary USING (column_name, x))
    SELECT source, id AS encounter_id,
           {", ".join(f"max(code) FILTER (column_name = '{name}') AS {name}_code" for name in _ENCODED_COLUMNS)}
    FROM coded GROUP BY source, id"""


def _target_statistics_sql(target: str) -> str:
    def build_smoothed_mean(window: str) -> str:
        return f"(coalesce(sum({target}) OVER ({window}), 0) + 0.5::DOUBLE) / (count({target}) OVER ({window}) + 1)"

    preceding_frame = (
        "ORDER BY encounter_id, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    keys = (
        (
            f"if(isfinite({column}), {column} + 0, NULL)"
            if column in CONTINUOUS_COLUMNS
            else column
        )
        for column in NOMINAL_COLUMNS
    )
    partitions = (f"PARTITION BY {key}" for key in keys)
    return ", ".join(
        f"if({target} IS NULL, {build_smoothed_mean(partition)}, {build_smoothed_mean(f'{partition} {preceding_frame}')})"
        for partition in partitions
    )


ORDERED_TARGET_STATISTICS = f"""
WITH stays AS (
    SELECT 'encounters' AS source, *, if(hospital_death IN (0, 1), hospital_death, NULL) AS death,
           if(isfinite({PRIOR_RISK}) AND {PRIOR_RISK} >= 0, {PRIOR_RISK}, NULL) AS risk
    FROM encounters
    UNION ALL BY NAME SELECT 'unlabeled_encounters' AS source, * FROM unlabeled_encounters
)
SELECT source, encounter_id, [{_target_statistics_sql("death")}] AS death_statistics,
       [{_target_statistics_sql("risk")}] AS risk_statistics
FROM stays
"""
