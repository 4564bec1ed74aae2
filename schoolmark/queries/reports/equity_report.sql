-- Uses: equity_gaps
SELECT school_code, school_name, district_name, academic_year,
       COLUMNS('^ach_...$'), COLUMNS('^ach_gap_'), COLUMNS('^large_gap_')
FROM equity_gaps
