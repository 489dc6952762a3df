SELECT 'WICK' AS term
