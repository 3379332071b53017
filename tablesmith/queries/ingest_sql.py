"""DuckDB reference SQL that the tests compare with the dictionary queries. View names match the table names."""

from tablesmith.queries.profiling_sql import unpivot_sql
from tablesmith.stays import CONTINUOUS_COLUMNS

ROLES_FROM_DICTIONARY = """
    WITH assigned AS (
        SELECT *, CASE WHEN variable_name IN ('icu_admit_type', 'pred') THEN NULL
                       WHEN variable_name = 'hospital_death' THEN 'target'
                       WHEN variable_name IN ('bmi', 'apache_2_diagnosis', 'apache_3j_diagnosis') THEN 'continuous'
                       WHEN data_type IN ('integer', 'numeric') THEN 'continuous'
                       WHEN data_type = 'string' THEN 'categorical'
                       WHEN data_type = 'binary' THEN 'binary' END AS column_role
        FROM column_dictionary)
    SELECT variable_name, column_role, count(*) FILTER (category = 'identifier') > 0 AS is_identifier
    FROM assigned WHERE column_role IS NOT NULL GROUP BY variable_name, column_role"""

VARIABLES_BY_UNIT = f"""
    SELECT unit_of_measure, string_agg(DISTINCT variable_name, ',' ORDER BY variable_name) AS variable_names,
           count(DISTINCT variable_name)::INTEGER AS n_variables, count(x) AS n_values,
           min(x) AS min_value, max(x) AS max_value
    FROM (SELECT DISTINCT unit_of_measure, variable_name FROM column_dictionary WHERE unit_of_measure IS NOT NULL)
    LEFT JOIN {unpivot_sql("encounters", CONTINUOUS_COLUMNS)} ON column_name = variable_name
    GROUP BY unit_of_measure"""
