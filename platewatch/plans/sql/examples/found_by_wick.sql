-- uses: finding_of_wick_term
SELECT * EXCLUDE (shown_grade) FROM finding_of_wick_term
