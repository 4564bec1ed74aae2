"""Labels used in the source sheets and required in the published tables."""

# Sentinel school number for district-level rows in the indicator sheets.
WHOLE_DISTRICT = "ALL"

# Indicator codes. TOTAL is the combined indicator in the totals sheet.
ACHIEVEMENT = "ACH"
GROWTH = "GRO"
READINESS = "PWR"
TOTAL = "TOTAL"

# Subcategories of the detail sheet.
ALL_STUDENTS = "All Students"
LOW_INCOME = "Free/Reduced-Price Lunch Eligible"
MULTILINGUAL = "Multilingual Learners"
DISABILITIES = "Students with Disabilities"
MINORITY = "Minority Students"
FOUR_YEAR_COHORT = "4 YEAR"
REPORTED_GROUPS = (ALL_STUDENTS, LOW_INCOME, MULTILINGUAL, DISABILITIES, MINORITY)

# Label for all students in the yearly subgroup feed.
FEED_ALL_STUDENTS = "All"

# Entity types of the rating history.
SCHOOL = "SCHOOL"
DISTRICT = "DISTRICT"

# Rating tiers from worst to best; a tier's rank is its 1-based position.
TURNAROUND = "Turnaround"
PRIORITY_IMPROVEMENT = "Priority Improvement"
IMPROVEMENT = "Improvement"
PERFORMANCE = "Performance"
TIERS = (TURNAROUND, PRIORITY_IMPROVEMENT, IMPROVEMENT, PERFORMANCE)
UNTIERED = "Other/Insufficient"

# Ratings for districts without a tier, best first.
ACCREDITED = ("Accredited w/ Distinction", "Accredited")

# Tiers that call for intervention, and tiers that meet expectations.
CONCERN_TIERS = (TURNAROUND, PRIORITY_IMPROVEMENT)
MEETING_TIERS = (PERFORMANCE, *ACCREDITED)

# Anomaly directions.
SPIKE = "spike"
DROP = "drop"
