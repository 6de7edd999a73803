count(*) FILTER (positive AND y = 1) AS tp,
count(*) FILTER (positive AND y = 0) AS fp,
count(*) FILTER (NOT positive AND y = 1) AS fn,
count(*) FILTER (NOT positive AND y = 0) AS tn
