"""Schema of the ICU stays table: its 186 columns, their roles and the model's default features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tablesmith.functions.values import as_number
from tablesmith.operators.tables import union_with_tag
from tablesmith.roles import Roles

KEY = "encounter_id"
HOSPITAL = "hospital_id"
TARGET = "hospital_death"
ID_COLUMNS = (KEY, "patient_id", HOSPITAL, "icu_id")

CATEGORICAL_COLUMNS = (
    "ethnicity",
    "gender",
    "hospital_admit_source",
    "icu_admit_source",
    "icu_stay_type",
    "icu_type",
    "apache_3j_bodysystem",
    "apache_2_bodysystem",
)
BINARY_COLUMNS = (
    "elective_surgery",
    "readmission_status",
    "apache_post_operative",
    "arf_apache",
    "gcs_unable_apache",
    "intubated_apache",
    "ventilated_apache",
    "aids",
    "cirrhosis",
    "diabetes_mellitus",
    "hepatic_failure",
    "immunosuppression",
    "leukemia",
    "lymphoma",
    "solid_tumor_with_metastasis",
)

ADMISSION_COLUMNS = ("age", "bmi", "height", "pre_icu_los_days", "weight")
DIAGNOSES = ("apache_2_diagnosis", "apache_3j_diagnosis")

# Hospital-reported mortality risk; negative values are invalid.
PRIOR_RISK = "apache_4a_hospital_death_prob"
PRIOR_RISKS = (PRIOR_RISK, "apache_4a_icu_death_prob")
NON_NEGATIVE_COLUMNS = ("pre_icu_los_days", *PRIOR_RISKS)

# Inputs to the APACHE severity score, and the measurements in each first-day and first-hour panel.
_SEVERITY_INPUTS = (
    "albumin",
    "bilirubin",
    "bun",
    "creatinine",
    "fio2",
    "gcs_eyes",
    "gcs_motor",
    "gcs_verbal",
    "glucose",
    "heart_rate",
    "hematocrit",
    "map",
    "paco2",
    "paco2_for_ph",
    "pao2",
    "ph",
    "resprate",
    "sodium",
    "temp",
    "urineoutput",
    "wbc",
)
_VITALS = (
    "diasbp",
    "diasbp_invasive",
    "diasbp_noninvasive",
    "heartrate",
    "mbp",
    "mbp_invasive",
    "mbp_noninvasive",
    "resprate",
    "spo2",
    "sysbp",
    "sysbp_invasive",
    "sysbp_noninvasive",
    "temp",
)
_LABS = (
    "albumin",
    "bilirubin",
    "bun",
    "calcium",
    "creatinine",
    "glucose",
    "hco3",
    "hemaglobin",
    "hematocrit",
    "inr",
    "lactate",
    "platelets",
    "potassium",
    "sodium",
    "wbc",
)
_BLOOD_GAS = ("arterial_pco2", "arterial_ph", "arterial_po2", "pao2fio2ratio")

CONTINUOUS_COLUMNS = (
    *ADMISSION_COLUMNS,
    *(f"{name}_apache" for name in _SEVERITY_INPUTS),
    *DIAGNOSES,
    *PRIOR_RISKS,
    *(
        f"{period}_{name}_{stat}"
        for panel in (_VITALS, _LABS, _BLOOD_GAS)
        for period in ("d1", "h1")
        for name in panel
        for stat in ("max", "min")
    ),
)

STAY_ROLES = Roles(
    ids=ID_COLUMNS,
    target=TARGET,
    continuous=CONTINUOUS_COLUMNS,
    categorical=CATEGORICAL_COLUMNS,
    binary=BINARY_COLUMNS,
)

# Columns that can be treated as unordered categories.
NOMINAL_COLUMNS = (*CATEGORICAL_COLUMNS, *BINARY_COLUMNS, "bmi", *DIAGNOSES)

# The scoring form's fields, which are the mortality model's only features by default.
MODEL_FEATURES = (
    "age",
    "ventilated_apache",
    "elective_surgery",
    "gcs_verbal_apache",
    "gcs_motor_apache",
    "d1_spo2_min",
    "icu_id",
)

# The wide feature set: 30 continuous features, a missing-value indicator for age and four feature crosses.
WIDE_CROSSES = (
    "paired_elective_surgery_ventilated_apache",
    "paired_ventilated_apache_lymphoma",
    "paired_apache_3j_bodysystem_apache_2_bodysystem",
    "threed_gender_icu_admit_source_apache_2_bodysystem",
)
WIDE_FEATURES = (
    "age",
    "d1_spo2_min",
    "gcs_motor_apache",
    "d1_bun_max",
    "d1_resprate_max",
    "apache_3j_diagnosis",
    "d1_bun_min",
    "d1_heartrate_max",
    "d1_heartrate_min",
    "d1_wbc_min",
    "gcs_verbal_apache",
    "d1_lactate_min",
    "gcs_eyes_apache",
    "urineoutput_apache",
    "d1_temp_max",
    "bmi",
    "d1_resprate_min",
    "d1_temp_min",
    "pre_icu_los_days",
    "d1_sysbp_min",
    "d1_sodium_max",
    "h1_resprate_min",
    "d1_sysbp_noninvasive_min",
    "h1_mbp_invasive_min",
    "d1_platelets_min",
    "d1_glucose_min",
    "d1_mbp_min",
    "d1_arterial_ph_min",
    "fio2_apache",
    "heart_rate_apache",
    "age_na",
    *WIDE_CROSSES,
)

# Data dictionary fixes: two nonexistent columns, the target, and three numeric columns typed as strings.
DICTIONARY_CORRECTIONS = {
    "icu_admit_type": None,
    "pred": None,
    TARGET: "target",
    "bmi": "continuous",
    "apache_2_diagnosis": "continuous",
    "apache_3j_diagnosis": "continuous",
}

# Fill value for missing data when a model needs to distinguish it from any real value.
SENTINEL = -999.0

# Minimum number of stays a hospital needs for non-empty train, validation and test sets.
MIN_HOSPITAL_STAYS = 11

# Values of the ``source`` column that identify each stays table after the union.
LABELLED_SOURCE = "encounters"
UNLABELED_SOURCE = "unlabeled_encounters"


def union_sources(stays: DataFrame, unlabeled: DataFrame) -> DataFrame:
    """Union both stays tables with a leading ``source`` column. Keys are unique only within a source."""
    return union_with_tag({LABELLED_SOURCE: stays, UNLABELED_SOURCE: unlabeled})


def labelled(stays: DataFrame) -> DataFrame:
    """Return the stays with a known outcome, casting the target to an integer (1 = died, 0 = survived)."""
    dtype = dict(stays.dtypes)[TARGET]
    if dtype != "int":
        stays = stays.withColumn(
            TARGET,
            expr(f"CASE {as_number(TARGET, dtype)} WHEN 0 THEN 0 WHEN 1 THEN 1 END"),
        )
    return stays.filter(col(TARGET).isin(0, 1))
