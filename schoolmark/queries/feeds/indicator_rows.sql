-- The complete rows of the yearly feed, with NaN and infinities as null.
SELECT row_order, school_code, district_code, academic_year, performance_tier,
       if(isfinite(COLUMNS('_(?:pts|mgp|rate)$')), COLUMNS('_(?:pts|mgp|rate)$'), NULL)
FROM school_indicators
WHERE school_code IS NOT NULL AND district_code IS NOT NULL AND academic_year IS NOT NULL
