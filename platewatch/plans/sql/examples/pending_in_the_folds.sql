-- uses: finding_of_fold_term
SELECT camis, dba, boro, zipcode, cuisine, nta, grade, shown_grade
FROM finding_of_fold_term
WHERE grade = 'Z' OR grade IS NULL
