"""DuckDB reference SQL that the tests compare with the corrected risks query. View names match the table names."""

CORRECTED_RISKS = """
    WITH latest AS (
        SELECT encounter_id, if(isfinite(new_risk), new_risk, NULL) AS risk FROM risk_corrections
        QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY issued_at DESC, risk DESC NULLS LAST) = 1)
    SELECT stays.encounter_id,
           CASE WHEN latest.encounter_id IS NOT NULL THEN risk
                WHEN isfinite(stays.apache_4a_hospital_death_prob) THEN stays.apache_4a_hospital_death_prob
           END AS apache_4a_hospital_death_prob,
           latest.encounter_id IS NOT NULL AS corrected
    FROM encounters stays LEFT JOIN latest ON latest.encounter_id = stays.encounter_id"""
