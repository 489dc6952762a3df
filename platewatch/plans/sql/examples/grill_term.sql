SELECT 'GRILL' AS term
