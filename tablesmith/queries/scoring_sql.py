"""DuckDB reference SQL that tests compare with the Spark ROC curve query. View names match the table names."""

ROC_CURVE = """
    WITH scores AS (
        SELECT apache_4a_hospital_death_prob + 0 AS threshold,
               count(*) FILTER (hospital_death = 1) AS died, count(*) FILTER (hospital_death = 0) AS survived
        FROM encounters
        WHERE hospital_death IN (0, 1)
          AND isfinite(apache_4a_hospital_death_prob) AND apache_4a_hospital_death_prob >= 0
        GROUP BY threshold)
    SELECT threshold, (sum(died) OVER above)::BIGINT AS tp, (sum(survived) OVER above)::BIGINT AS fp,
           sum(died) OVER above / nullif(sum(died) OVER (), 0) AS tpr,
           sum(survived) OVER above / nullif(sum(survived) OVER (), 0) AS fpr
    FROM scores WINDOW above AS (ORDER BY threshold DESC)"""
