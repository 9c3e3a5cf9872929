FROM assignments WHERE hours_worked IS DISTINCT FROM 0
