SELECT count(*) AS records FROM inspections
