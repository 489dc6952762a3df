SELECT 'FOLD' AS term
